"""Connected components by alternating large-star and small-star steps.

Each step rewires links towards smaller ids without changing what is
connected: a large-star step links the larger neighbours of every node to its
smallest one, a small-star step does the same for the smaller neighbours. The
links end up as stars around the smallest node of each component. The number of
steps grows with the logarithm of the number of nodes, whatever the order of
the ids, and there is no cap on it. The links are written to the session's
checkpoint folder after each pair of steps, so a lost executor costs one pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.session import work_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; ``component`` is its smallest node.

    ``links`` has two columns of ids in either direction; repeated links, links
    to oneself and NULLs do no harm. Nodes without a link to another are left out.
    """
    work_dir(links.sparkSession)
    pairs = links.toDF("a", "b")
    current = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum("b")).first()
        if mark == state:
            break
        state = mark
        current = _small_star(_large_star(current)).checkpoint()
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.union(centres)


def min_label_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, label) where label is the smallest ``left`` id in the component.

    ``edges`` links ``left`` (a long id) to ``right`` (any key); nodes of the left
    side that share a key belong together.
    """
    edges = edges.select(left, right).distinct()
    smallest = edges.groupBy(right).agg(F.min(left).alias("label"))
    components = connected_components(edges.join(smallest, right).select(left, "label"))
    return (
        edges.select(left)
        .distinct()
        .join(components.withColumnRenamed("node", left), left, "left")
        .select(left, F.coalesce("component", left).alias("label"))
    )
