"""Staging: merge the monthly files into one typed call table.

The staged table is the input of every report. It keeps every row of the
monthly files except those without a customer; empty or blank names, repeated
rows and all other values pass unchanged, because the billing system counts
identical rows as separate calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.plans.ledger import write_ledger
from tollbook.sources import schemas
from tollbook.sources.tables import BillingFolder, read_months


def drop_null_customers(calls: DataFrame) -> DataFrame:
    """The only cleaning step of staging: calls with a NULL customer go."""
    return calls.where(F.col("customer").isNotNull())


def staged_calls(calls: DataFrame) -> DataFrame:
    """Staged calls from the union of the monthly files, in staging order."""
    return drop_null_customers(calls).select(*schemas.STAGED_CALL_COLUMNS)


def read_staged(spark: SparkSession, folder: BillingFolder) -> DataFrame:
    """Staged calls straight from the monthly files (no table written)."""
    return staged_calls(read_months(spark, folder))


def write_staged(calls: DataFrame, path: str, periods: list[str]) -> None:
    """Write the staged table, partitioned by period, replacing any earlier copy; ``periods`` are all that it holds.

    The write replaces the whole table, so running it again, or again after a
    stop part way, leaves exactly the same rows.
    """
    write_ledger(staged_calls(calls), path, periods)


def read_staged_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written staged table back, with its columns in staging order.

    The schema is given rather than inferred, so a quarter without calls (no
    period partitions written) reads back as an empty table.
    """
    return spark.read.schema(schemas.STAGED_CALLS).parquet(path).select(*schemas.STAGED_CALL_COLUMNS)
