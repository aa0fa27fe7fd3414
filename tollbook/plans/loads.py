"""Incremental, idempotent loads of monthly call files.

Each load rates one monthly file and *replaces* that period's partition of a
partitioned table, also when the new file has no calls, so a repeated load or a
rerun after a stop leaves the same table, and other months stay untouched.
The invoice table is rebuilt from its per-load contribution table after each
load: a reload of a month replaces that month's contributions, and invoice
lines touched by late calls from a later file are restated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbook.functions import rating
from tollbook.functions.timeparts import utc_month
from tollbook.plans.ledger import ok_calls, replace_period

LOADED_LEDGER_COLUMNS = [
    "period",
    "customer",
    "account_id",
    "duration_seconds",
    "called_from",
    "call_start",
    "status",
    "revenue",
    "cost",
]


def load_month_into_ledger(rated_month: DataFrame, ledger_path: str, period: str) -> StructType:
    """Replace the rows of ``period`` in the ledger table with ``rated_month``;
    returns the schema written, for reading the table back."""
    rows = rated_month.select(*LOADED_LEDGER_COLUMNS)
    replace_period(rows, ledger_path, period)
    return rows.schema


def read_loaded_ledger(spark: SparkSession, ledger_path: str, schema: StructType) -> DataFrame:
    """The loaded ledger; read with its schema so months without calls
    (no partitions) read back as no rows."""
    return spark.read.schema(schema).parquet(ledger_path).select(*LOADED_LEDGER_COLUMNS)


def invoice_contributions(rated_month: DataFrame) -> DataFrame:
    """A load's contribution to each (customer, call month) invoice line."""
    ok = ok_calls(rated_month).withColumn("call_month", utc_month(F.col("call_start")))
    return ok.groupBy("period", "customer", "call_month").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("revenue").alias("revenue")
    )


def merge_invoice_month(
    spark: SparkSession, rated_month: DataFrame, contributions_path: str, invoice_path: str, period: str
) -> None:
    """Merge one loaded month into the invoice table.

    The month's contributions replace that period's earlier contributions (so
    reloading is idempotent), then the invoice lines are rebuilt from all
    contributions: calls and exact revenue summed per line, and ``revisions``
    counting the file periods that contributed to it.
    """
    added = invoice_contributions(rated_month)
    replace_period(added, contributions_path, period)
    contributions = spark.read.schema(added.schema).parquet(contributions_path)
    invoice = contributions.groupBy("customer", "call_month").agg(
        F.sum("calls").cast("long").alias("calls"),
        rating.money(F.sum("revenue")).alias("total_billing"),
        F.countDistinct("period").cast("int").alias("revisions"),
    )
    invoice.write.mode("overwrite").parquet(invoice_path)


def run_loads(periods: list[str], load: Callable[[str], None]) -> None:
    """Run ``load`` for each period in order (a period may repeat)."""
    for period in periods:
        load(period)
