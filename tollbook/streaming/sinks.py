"""Exactly-once table sinks for ``foreachBatch``.

Structured Streaming may re-run a micro-batch after a failure, with the same
batch id and the same rows. ``write_batch`` writes a batch into its own
``batch_id=<n>`` partition, so a re-run replaces its earlier attempt instead of
adding to it.

``read_changelog`` reads all batches, for rows that add up; ``latest_rows`` reads
the newest row per key, which is how a keyed upsert table is read without a
transactional format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch as partition ``batch_id``, replacing a re-run."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_changelog(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All batches of a changelog table. With the batches' ``schema`` given, a
    table whose batches were all empty (no partitions) reads as no rows."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """The newest version of every key in a changelog table."""
    log = read_changelog(spark, path, schema)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
    return newest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])
