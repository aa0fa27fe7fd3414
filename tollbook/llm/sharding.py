"""A uniform random shuffle of documents into shards of exactly equal size.

How many documents go from each block of the input to each shard is drawn
first, from the distribution a perfect shuffle would give: the rows of a
matrix with fixed margins, which is multivariate hypergeometric. The documents
then move accordingly: permuted within their block, dealt out by the matrix,
permuted again within their shard. Every arrangement is equally likely, shard
sizes differ by one row at most, and no task holds more than a block or shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard, drawn as a uniform shuffle would.

    Row sums are ``block_rows``; column sums are equal to within one row, with
    the larger shards first.
    """
    total = int(sum(block_rows))
    room = np.full(shards, total // shards, dtype=np.int64)
    room[: total % shards] += 1
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(block_rows), shards), dtype=np.int64)
    for block, rows in enumerate(block_rows):
        matrix[block] = rng.multivariate_hypergeometric(room, int(rows), method="marginals")
        room -= matrix[block]
    return matrix


def shuffled_into_shards(docs: DataFrame, shards: int, seed: int = 0, block_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there from 0.

    All columns of ``docs`` are kept; input columns called ``shard`` or
    ``slot`` are replaced. The result depends on the ids and the seed alone,
    never on how Spark splits the input, so a repeated task deals the same
    rows. Documents with NULL text move like any other; rows with a NULL or
    repeated ``doc_id`` share a block. Shards may be empty when there are fewer
    documents than shards. The matrix has a row per ``block_rows`` documents.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    blocks = max(1, -(-docs.count() // block_rows))
    block = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(blocks)).cast("int")
    counted = {r["block"]: r["count"] for r in docs.groupBy(block.alias("block")).count().collect()}
    matrix = communication_matrix([counted.get(b, 0) for b in range(blocks)], shards, seed)
    dealt = spark.createDataFrame(
        list(enumerate(np.cumsum(matrix, axis=1).tolist())), "block int, until array<long>"
    )

    def permuted(group: str, round_seed: int) -> F.Column:
        draw = F.xxhash64(F.lit(seed), F.lit(round_seed), F.col("row.doc_id"))
        order = Window.partitionBy(group).orderBy(draw, F.col("row.doc_id"))
        return F.row_number().over(order) - F.lit(1)

    return (
        docs.select(F.struct(*kept).alias("row"), block.alias("block"))
        .withColumn("place", permuted("block", 1))
        .join(dealt, "block")
        .select("row", F.size(F.filter("until", lambda end: end <= F.col("place"))).alias("shard"))
        .withColumn("slot", permuted("shard", 2).cast("long"))
        .select("row.*", "shard", "slot")
    )
