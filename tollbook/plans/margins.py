"""Gross margin of billable calls by any dimensions, each call counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.plans.ledger import ok_calls

MARGIN_COLUMNS = ["total_billing", "total_cost", "gross_margin_percentage", "calls"]


def margin_by(ledger: DataFrame, dims: list[str]) -> DataFrame:
    """Billing, cost and margin per ``dims`` over ``ok`` ledger rows.

    Totals are rounded once; the margin is taken from the rounded totals and is
    NULL when billing rounds to 0, so a loss is never shown as 0%.
    """
    sums = ok_calls(ledger).groupBy(*dims).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.count(F.lit(1)).alias("calls"),
    )
    return with_margin(sums, dims)


def with_margin(sums: DataFrame, dims: list[str], extra: list[str] | None = None) -> DataFrame:
    """Round ``revenue``/``cost`` sums and add the margin of the rounded totals."""
    billing = rating.money(F.col("revenue"))
    cost = rating.money(F.col("cost"))
    return sums.select(
        *dims,
        billing.alias("total_billing"),
        cost.alias("total_cost"),
        rating.margin_pct(billing, cost).alias("gross_margin_percentage"),
        F.col("calls").cast("long").alias("calls"),
        *(extra or []),
    )


def margin_cube(ledger: DataFrame, dims: list[str], calls: F.Column | None = None) -> DataFrame:
    """Margin for every combination of ``dims``, with all subtotals and the grand total.

    ``grouped_by`` names the dimensions of a row, joined by commas; it tells a
    subtotal from a value that is NULL. ``calls`` says how many calls a row of
    ``ledger`` stands for (default: 1). Only the sums of the full combinations are
    copied for the subtotals, not the calls.
    """
    names = F.concat_ws(",", *[F.when(F.grouping(d) == F.lit(0), F.lit(d)) for d in dims])
    added = [F.sum(c).alias(c) for c in ("revenue", "cost", "calls")]
    single = ok_calls(ledger).withColumn("calls", F.lit(1) if calls is None else calls).groupBy(*dims).agg(*added)
    sums = single.cube(*dims).agg(names.alias("grouped_by"), *added)
    return with_margin(sums, ["grouped_by", *dims])
