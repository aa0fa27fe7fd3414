"""A small table of sums that stands in for the rated calls.

It holds one row per period, customer, account and origin class. Margins by any
of these or of the account's attributes, and rate scenarios, follow from it
exactly, so reports after a load need not read calls again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.operators.cards import STATUS_OK
from tollbook.plans.ledger import ok_calls

SUMMARY_KEYS = ["period", "customer", "account_id", "origin"]
# Each account has one value of these. As keys they spare the tasks from sorting their calls.
ACCOUNT_COLUMNS = ["country", "vendor", "number_type"]


def call_summary(ledger: DataFrame) -> DataFrame:
    """Exact sums of the billable calls per ``SUMMARY_KEYS``, with the account's attributes."""
    origin = F.when(rating.is_mobile(F.col("called_from")), F.lit("mobile")).otherwise(F.lit("landline"))
    return (
        ok_calls(ledger)
        .withColumn("origin", origin)
        .groupBy(*SUMMARY_KEYS, *ACCOUNT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("calls"),
            *[F.sum(c).alias(c) for c in ("client_minutes", "billed_seconds", "revenue", "cost")],
        )
    )


def as_ledger(summary: DataFrame) -> DataFrame:
    """The summary in the ledger's terms: each row stands for ``calls`` billable calls of one origin class."""
    mobile = F.when(F.col("origin") == F.lit("mobile"), F.lit(rating.MOBILE))
    return summary.withColumns({"called_from": mobile, "status": F.lit(STATUS_OK)})
