"""Sets of tables that readers see all at once or not at all.

A release is a folder with several tables. Nobody reads it until it is published:
one row, in one file, in the log of releases. Readers take the newest release
from that log, so a run that stops between two tables leaves them the last
complete set, and the next run starts in a folder of its own. Older releases
stay readable; removing them is left to the storage's retention rules.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.plans.ledger import write_ledger

_LOG = "release long, folder string, published_at timestamp"


def _newest(spark: SparkSession, root: str):
    """The log's newest row, or None before the first release."""
    try:
        log = spark.read.schema(_LOG).parquet(posixpath.join(root, "log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.desc("release"), F.desc("folder")).first()


@dataclass(frozen=True)
class Release:
    """A set of tables in the making."""

    spark: SparkSession
    root: str
    folder: str

    def write(self, table: str, rows: DataFrame, periods: list[str] | None = None) -> DataFrame:
        """Write ``rows`` as ``table`` of this release, by period if all its ``periods`` are given; returns the table read back."""
        path = posixpath.join(self.folder, table)
        if periods is None:
            rows.write.parquet(path)
        else:
            write_ledger(rows, path, periods)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def publish(self) -> None:
        """Make this release the one that readers see."""
        last = _newest(self.spark, self.root)
        entry = self.spark.range(1).select(
            F.lit(last.release + 1 if last else 1).cast("long").alias("release"),
            F.lit(self.folder).alias("folder"),
            F.current_timestamp().alias("published_at"),
        )
        entry.coalesce(1).write.mode("append").parquet(posixpath.join(self.root, "log"))


def new_release(spark: SparkSession, root: str) -> Release:
    return Release(spark, root, posixpath.join(root, "releases", uuid.uuid4().hex))


def released_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``table`` of the newest release under ``root``; ValueError before the first one."""
    newest = _newest(spark, root)
    if newest is None:
        raise ValueError(f"nothing was published under {root}")
    return spark.read.parquet(posixpath.join(newest.folder, table))
