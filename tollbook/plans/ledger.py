"""The call ledger: every staged call priced once against both rate cards.

Unlike the legacy reports, which pair billing and cost subtotals on the
customer name, the ledger keeps one row per call. It joins the calls once to a
per-account dimension (``operators.cards.account_terms``), so a repeated card
row can never multiply a call; instead the call gets the status
``ambiguous_rate`` and no price. Revenue and cost are exact (unrounded) and
only set on ``ok`` calls, which is what every ledger analysis sums.

The join is an equi-join on ``account_id`` in which each task holds its part of
the dimension, one row per account, and lets the calls pass by. Calls are never
sorted for it, so the calls of a hot account take no memory, and adaptive
execution can still split their partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.operators import cards

LEDGER_COLUMNS = [
    "period",
    "customer",
    "account_id",
    "duration_seconds",
    "called_from",
    "call_start",
    "country",
    "vendor",
    "carrier_country",
    "number_type",
    "client_minutes",
    "billed_seconds",
    "revenue",
    "cost",
    "status",
]


def priced_calls(
    calls: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame
) -> DataFrame:
    """``calls`` with the card attributes, rates, rule, prices and status of each row.

    Needs ``account_id``, ``duration_seconds`` and ``called_from``; prices are for
    one call. Other columns are kept.
    """
    terms = cards.account_terms(client_rates, carrier_rates, vendor_rules)
    return with_prices(calls.join(terms.hint("shuffle_hash"), "account_id", "left"))


def with_prices(joined: DataFrame) -> DataFrame:
    """Price and status of calls that carry the terms of their account, if it has any."""
    d = F.col("duration_seconds")
    status = F.coalesce(
        F.when(F.col("account_id").isNull(), F.lit(cards.STATUS_NO_CLIENT)),
        F.col("account_status"),
        # An account in neither card has no terms row at all.
        F.when(F.col("client_rows").isNull(), F.lit(cards.STATUS_NO_CLIENT)),
        F.when(d.isNull(), F.lit(cards.STATUS_NO_DURATION)),
        F.lit(cards.STATUS_OK),
    )
    ok = status == F.lit(cards.STATUS_OK)
    minutes = rating.client_minutes(d)
    billed = rating.billed_seconds(
        d, F.col("minimum_seconds"), F.col("step_seconds"), F.col("direction")
    )
    client_rate = rating.rate_for_origin(
        F.col("called_from"), F.col("client_mobile_rate"), F.col("client_landline_rate")
    )
    carrier_rate = rating.rate_for_origin(
        F.col("called_from"), F.col("carrier_mobile_rate"), F.col("carrier_landline_rate")
    )
    return joined.select(
        "*",
        minutes.alias("client_minutes"),
        billed.alias("billed_seconds"),
        carrier_rate.alias("carrier_rate"),
        status.alias("status"),
    ).select(
        "*",
        F.when(ok, rating.exact(F.col("client_minutes") * client_rate)).alias("revenue"),
        F.when(ok, rating.exact(F.col("billed_seconds") * carrier_rate)).alias("cost"),
    )


def call_ledger(
    staged: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame
) -> DataFrame:
    """One row per staged call with its card attributes, prices and status."""
    return priced_calls(staged, client_rates, carrier_rates, vendor_rules).select(*LEDGER_COLUMNS)


def account_traffic(
    staged: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame
) -> DataFrame:
    """The billable calls per account, duration and origin class.

    Calls are counted before they meet the rate cards, so an account with a large
    part of all calls shrinks to its distinct durations before the join. ``calls``
    is their number; ``client_minutes``, ``revenue`` and ``cost`` are their sums;
    ``customer`` is the smallest name; ``called_from`` is 'Mobile' or NULL.
    """
    origin = F.when(rating.is_mobile(F.col("called_from")), F.lit(rating.MOBILE)).alias("called_from")
    groups = staged.groupBy("account_id", "duration_seconds", origin).agg(
        F.count(F.lit(1)).alias("calls"), F.min("customer").alias("customer")
    )
    return ok_calls(priced_calls(groups, client_rates, carrier_rates, vendor_rules)).withColumns(
        {
            "client_minutes": F.col("calls") * F.col("client_minutes"),
            "revenue": rating.exact(F.col("calls") * F.col("revenue")),
            "cost": rating.exact(F.col("calls") * F.col("cost")),
        }
    )


def ok_calls(ledger: DataFrame) -> DataFrame:
    """The billable calls: ledger rows with status ``ok``."""
    return ledger.where(F.col("status") == F.lit(cards.STATUS_OK))


def write_ledger(ledger: DataFrame, path: str, periods: list[str]) -> None:
    """Write the ledger partitioned by period, replacing any earlier copy; ``periods`` are all that it holds.

    Each period is written by itself: a single write would have every task sort its calls by period first.
    """
    ledger.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("period").parquet(path)
    for period in periods:
        replace_period(ledger.where(F.col("period") == F.lit(period)), path, period)


def replace_period(rows: DataFrame, path: str, period: str) -> None:
    """Replace the rows of ``period`` in a table partitioned by period.

    All of ``rows`` belong to ``period``. Without rows the period becomes empty;
    other periods stay as they are.
    """
    rows.drop("period").write.mode("overwrite").parquet(f"{path}/period={period}")
