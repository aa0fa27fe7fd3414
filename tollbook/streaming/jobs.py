"""Structured Streaming: rate calls as they arrive and keep running totals.

The monthly call files are read as a file stream and rated with a stream-static
join against the per-account card terms, exactly as the batch ledger rates
them. Each batch reads the rate cards again, so a batch takes as many of the
waiting files as ``BATCH_BYTES`` allows, however small the part files are. Progress lives in a checkpoint folder under
the session's shared ``spark.checkpoint.dir``; a stopped query restarted
with the same folders resumes where it stopped, and the sinks are
exactly-once (each batch has its own partition, which a repeated batch
replaces).

Running totals are tables too: each batch adds its own sums, and readers add up
the batches. So late calls count in their own day or hour, however late, and no
task holds totals in memory between batches.
"""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbook.functions import rating
from tollbook.functions.timeparts import utc_date, utc_hour_start
from tollbook.operators import cards
from tollbook.plans.ledger import LEDGER_COLUMNS, call_ledger
from tollbook.sources import schemas
from tollbook.sources.tables import BillingFolder
from tollbook.streaming.sinks import latest_rows, read_changelog, write_batch


#: Size of the files that one batch takes; a larger file is a batch of its own.
BATCH_BYTES = 2 << 30


def call_stream(spark: SparkSession, folder: BillingFolder, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The monthly call files as a stream of staged calls, each tagged with
    the billing period of the file it arrived in."""
    names = ",".join(m.table for m in folder.months)
    pattern = posixpath.join(folder.root, f"{{{names}}}.{folder.fmt}")
    raw = (
        spark.readStream.schema(schemas.MONTHLY_CALLS)
        .option("maxBytesPerTrigger", batch_bytes)
        .format(folder.fmt)
        .load(pattern)
    )
    # A table is a file or a folder of part files, so its name may be anywhere in the path.
    file_path = F.col("_metadata.file_path")
    period = None
    for m in folder.months:
        hit = F.concat(file_path, F.lit("/")).contains(f"/{m.table}.{folder.fmt}/")
        period = F.when(hit, F.lit(m.period)) if period is None else period.when(hit, F.lit(m.period))
    tagged = raw.select(period.alias("period"), *schemas.MONTHLY_CALLS.names)
    return tagged.where(F.col("customer").isNotNull())


def rated_stream(
    spark: SparkSession,
    folder: BillingFolder,
    client_rates: DataFrame,
    carrier_rates: DataFrame,
    vendor_rules: DataFrame,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Arriving calls priced like ``call_ledger`` (stream-static left join)."""
    return call_ledger(call_stream(spark, folder, batch_bytes), client_rates, carrier_rates, vendor_rules)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def stream_ledger(rated: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append rated calls to the ledger table, exactly once.

    Batches are not split by period: every task would have to sort its calls for that.
    """
    _run(rated.select(*LEDGER_COLUMNS).writeStream.foreachBatch(partial(write_batch, path=table_path)), checkpoint)


def _ok(rated: DataFrame) -> DataFrame:
    return rated.where(F.col("status") == F.lit(cards.STATUS_OK))


def _stream_sums(rows: DataFrame, keys: list[str], sums: list[F.Column], table_path: str, checkpoint: str) -> StructType:
    """Add the ``sums`` of each batch per ``keys`` to a table; returns their schema."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*keys).agg(*sums), batch_id, table_path)

    _run(rows.writeStream.foreachBatch(write), checkpoint)
    return rows.groupBy(*keys).agg(*sums).schema


def stream_daily_margin(rated: DataFrame, table_path: str, checkpoint: str) -> StructType:
    """Running billing and cost per UTC call day and client country."""
    rows = _ok(rated).select(utc_date(F.col("call_start")).alias("day"), "country", "revenue", "cost")
    sums = [F.count(F.lit(1)).alias("calls"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost")]
    return _stream_sums(rows, ["day", "country"], sums, table_path, checkpoint)


def read_daily_margin(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    batches = read_changelog(spark, table_path, schema)
    sums = batches.groupBy("day", "country").agg(*[F.sum(c).alias(c) for c in ("calls", "revenue", "cost")])
    billing = rating.money(F.col("revenue"))
    cost = rating.money(F.col("cost"))
    return sums.select(
        "day",
        "country",
        F.col("calls").cast("long"),
        billing.alias("total_billing"),
        cost.alias("total_cost"),
        rating.margin_pct(billing, cost).alias("gross_margin_percentage"),
    )


def stream_client_spend(rated: DataFrame, table_path: str, checkpoint: str) -> StructType:
    """Running calls, billing, cost and latest call per customer."""
    sums = [
        F.count(F.lit(1)).alias("calls"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.max("call_start").alias("last_call_start"),
    ]
    rows = _ok(rated).select("customer", "revenue", "cost", "call_start")
    return _stream_sums(rows, ["customer"], sums, table_path, checkpoint)


def read_client_spend(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    sums = read_changelog(spark, table_path, schema).groupBy("customer").agg(
        *[F.sum(c).alias(c) for c in ("calls", "revenue", "cost")], F.max("last_call_start").alias("last_call_start")
    )
    return sums.select(
        "customer",
        F.col("calls").cast("long"),
        rating.money(F.col("revenue")).alias("total_billing"),
        rating.money(F.col("cost")).alias("total_cost"),
        "last_call_start",
    )


def stream_hourly_vendor_cost(rated: DataFrame, table_path: str, checkpoint: str) -> StructType:
    """Running carrier cost per vendor and UTC call-start hour."""
    rows = _ok(rated).select("vendor", utc_hour_start(F.col("call_start")).alias("window_start"), "billed_seconds", "cost")
    sums = [F.count(F.lit(1)).alias("calls"), F.sum("billed_seconds").alias("billed_seconds"), F.sum("cost").alias("cost")]
    return _stream_sums(rows, ["vendor", "window_start"], sums, table_path, checkpoint)


def read_hourly_vendor_cost(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    batches = read_changelog(spark, table_path, schema)
    sums = batches.groupBy("vendor", "window_start").agg(*[F.sum(c).alias(c) for c in ("calls", "billed_seconds", "cost")])
    return sums.select(
        "vendor",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("calls").cast("long"),
        F.col("billed_seconds").cast("long"),
        rating.money(F.col("cost")).alias("total_cost"),
    )


# Cumulative billing levels that raise a spend alert.
SPEND_THRESHOLDS = (100, 1000, 10000)

_DAY_REVENUE = "customer string, day date, revenue decimal(38,6)"

# The rows a batch writes for the customers it touched. Without a day, the
# threshold is not reached (any more).
_ALERTS = "customer string, threshold int, alert_day date, billing_at_alert decimal(38,2)"


def alert_standing(day_revenue: DataFrame, thresholds: tuple[int, ...] = SPEND_THRESHOLDS) -> DataFrame:
    """For every customer of ``day_revenue`` and every threshold, the first day on which all revenue so far reaches it.

    ``day_revenue`` may hold several rows of one customer and day.
    """
    days = day_revenue.groupBy("customer", "day").agg(F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("customer").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.withColumn("total", F.sum("revenue").over(so_far).cast("decimal(38,6)"))
    found = [
        F.struct(F.lit(t).alias("threshold"), F.min(F.when(F.col("total") >= F.lit(t), F.struct("day", "total"))).alias("first"))
        for t in thresholds
    ]
    return totals.groupBy("customer").agg(F.array(*found).alias("found")).select("customer", F.inline("found")).select(
        "customer",
        "threshold",
        F.col("first.day").alias("alert_day"),
        rating.money(F.col("first.total")).alias("billing_at_alert"),
    )


def stream_spend_alerts(
    rated: DataFrame, day_revenue_path: str, alerts_path: str, checkpoint: str, thresholds: tuple[int, ...] = SPEND_THRESHOLDS
) -> None:
    """Emit spend alerts as calls arrive, and withdraw those that late calls undo.

    Each batch adds its revenue per customer and day to a table, and from that
    writes the standing of all thresholds of the customers it touched. Earlier
    calls are never read again, and no task holds the customers in memory.
    """
    revenue = _ok(rated).select("customer", utc_date(F.col("call_start")).alias("day"), "revenue")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = batch.where("day IS NOT NULL AND revenue IS NOT NULL").groupBy("customer", "day")
        write_batch(days.agg(F.sum("revenue").cast("decimal(38,6)").alias("revenue")), batch_id, day_revenue_path)
        so_far = read_changelog(spark, day_revenue_path, StructType.fromDDL(_DAY_REVENUE))
        touched = so_far.where(F.col("batch_id") == F.lit(batch_id)).select("customer").distinct()
        write_batch(alert_standing(so_far.join(touched, "customer", "left_semi"), thresholds), batch_id, alerts_path)

    _run(revenue.writeStream.foreachBatch(write), checkpoint)


def read_spend_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that hold: the newest standing of each (customer, threshold) that is reached."""
    return latest_rows(spark, alerts_path, ["customer", "threshold"], StructType.fromDDL(_ALERTS)).where("alert_day IS NOT NULL")
