"""The six original reports in print order, every line numbered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions import rating

KEYS = ["key_1", "key_2", "key_3"]
VALUES = ["total_billing", "total_cost", "gross_margin_percentage"]


def book_lines(reports: dict[str, DataFrame]) -> DataFrame:
    """The rows of all reports under common columns; a report's key columns come first."""

    def lines(name: str, report: DataFrame) -> DataFrame:
        keys = [F.col(c) for c in report.columns if c not in VALUES]
        keys += [F.lit(None).cast("string")] * (len(KEYS) - len(keys))
        values = [F.col(c) if c in report.columns else F.lit(None).cast(rating.MONEY).alias(c) for c in VALUES]
        return report.select(F.lit(name).alias("report"), *[k.alias(n) for k, n in zip(keys, KEYS, strict=True)], *values)

    return reduce(DataFrame.unionByName, [lines(name, report) for name, report in reports.items()])


def write_in_order(lines: DataFrame, sorted_path: str, book_path: str) -> DataFrame:
    """Number the lines of each report and write them so that files in name order read in line order.

    The lines are sorted once over all tasks and written with their place in their
    task. A few counts per task then give every line its number; no task holds a report.
    """
    spark = lines.sparkSession
    order = ["report", *KEYS]
    place = F.monotonically_increasing_id()
    lines.orderBy(*order).withColumn("place", place).write.mode("overwrite").parquet(sorted_path)
    placed = spark.read.parquet(sorted_path)
    part = F.shiftright("place", 33)
    earlier = Window.partitionBy("report").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("report", part.alias("part"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
        .select("report", "part", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("lines_before"))
    )
    numbered = placed.withColumn("part", part).join(starts, ["report", "part"]).select(
        "report", (F.col("lines_before") + F.col("place") - F.col("first") + F.lit(1)).alias("line_no"), *KEYS, *VALUES
    )
    numbered.orderBy("report", "line_no").write.mode("overwrite").partitionBy("report").parquet(book_path)
    return spark.read.schema(numbered.schema).parquet(book_path).select(*numbered.columns)
