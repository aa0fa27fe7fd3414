"""The quarter's close: one pricing of all calls, and every table that follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.functions.timeparts import utc_month
from tollbook.operators.cards import STATUS_OK
from tollbook.plans.carriers import compare_invoices
from tollbook.plans.ledger import ok_calls
from tollbook.plans.margins import with_margin
from tollbook.sources.releases import Release

#: Dimensions of the published margin table.
MARGIN_DIMS = ["customer", "country", "vendor", "number_type"]


def close_quarter(release: Release, ledger: DataFrame, invoices: DataFrame, periods: list[str]) -> DataFrame:
    """Write and publish the quarter's tables; returns its control totals.

    ``priced_calls`` is the ledger by period, and ``periods`` are all that it holds. The control totals and the other
    tables follow from the calls' sums, which are small and written once as ``call_sums``: ``client_invoices`` per
    customer and call month, ``carrier_check`` per vendor and call month beside the
    carriers' own invoices, and ``margins`` per ``MARGIN_DIMS``, all three of billable calls only.
    """
    all_sums = release.write("call_sums", call_sums(release.write("priced_calls", ledger, periods)))
    sums = ok_calls(all_sums)

    clients = sums.groupBy("customer", "call_month").agg(*_sums("calls", "revenue"))
    release.write(
        "client_invoices", clients.select("customer", "call_month", "calls", rating.money(F.col("revenue")).alias("total_billing"))
    )
    carriers = sums.groupBy("vendor", "call_month").agg(
        F.sum("billed_seconds").alias("carried_seconds"),
        F.sum("cost").alias("carried_cost"),
        F.sum("cost").alias("ledger_cost"),
    )
    release.write("carrier_check", compare_invoices(carriers, invoices).drop("ledger_cost"))
    release.write("margins", with_margin(sums.groupBy(*MARGIN_DIMS).agg(*_sums("calls", "revenue", "cost")), MARGIN_DIMS))
    release.publish()
    return control_totals(all_sums)


def _sums(*columns: str) -> list[F.Column]:
    return [F.sum(c).alias(c) for c in columns]


def call_sums(ledger: DataFrame) -> DataFrame:
    """The ledger added up per period and status, billable calls also per ``MARGIN_DIMS`` and call month."""
    billable = F.col("status") == F.lit(STATUS_OK)
    details = {c: F.col(c) for c in MARGIN_DIMS} | {"call_month": utc_month(F.col("call_start"))}
    return ledger.groupBy("period", "status", *[F.when(billable, value).alias(name) for name, value in details.items()]).agg(
        F.count(F.lit(1)).alias("calls"), *_sums("billed_seconds", "revenue", "cost")
    )


def control_totals(sums: DataFrame) -> DataFrame:
    """Calls, billing and cost per period and status from ``call_sums``; a period's calls add up to its staged file."""
    return sums.groupBy("period", "status").agg(
        F.sum("calls").alias("calls"),
        *[rating.money(F.coalesce(F.sum(c), F.lit(0))).alias(t) for c, t in (("revenue", "total_billing"), ("cost", "total_cost"))],
    )
