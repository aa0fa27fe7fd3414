"""Exact deduplication that no group of copies can overload.

Equal texts are combined in three stages, each comparing whole texts:

1. every task reduces the copies among its own rows to one row (Spark's
   map-side aggregation),
2. the survivors meet in groups salted by task, so that a text with billions
   of copies still reaches each reducer once per task of its salt,
3. the few winners of the salted groups are combined into one.

Only DataFrame functions run here; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.scratch import written

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text as it is compared: NULL is empty, each run of white space one space."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE_RUN, " ")


def exact_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest
    ``doc_id`` of the group), ``group_size`` (rows), ``kept`` and
    ``text_sha256`` of the normalised text. Other columns of ``docs`` are not
    read, so their names cannot clash. NULL and empty texts form one group.
    Rows that repeat a ``doc_id`` are counted separately and share its verdict.
    A NULL ``doc_id`` is kept only if its whole group has none. An empty table
    gives an empty result.

    The rows are labelled through the 256-bit digest of the whole text; the
    last stage stops the job if two different texts should ever share one.
    """
    rows = docs.select(F.col("doc_id"), normalised(F.col("text")).alias("content")).withColumn(
        "digest", F.unhex(F.sha2("content", 256))
    )
    merged_by_salt = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("salt", "digest", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    winners = (
        merged_by_salt.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .groupBy("digest")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.count(F.lit(1)).alias("texts"),
        )
        .select(
            "digest",
            "keep_id",
            F.when(F.col("texts") == 1, F.col("group_size"))
            .otherwise(F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long"))
            .alias("group_size"),
        )
    )
    return (
        rows.select("doc_id", "digest")
        .join(written(winners, "exact-groups"), "digest", "left")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def without_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns kept."""
    dropped = exact_groups(docs, salts).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
