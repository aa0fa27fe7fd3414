"""Running sums over long ordered groups, without a task that holds a whole group.

A window over a group sorts all its rows in one task, and one large client or
carrier may own a third of all rows. Here a group is cut into consecutive
segments. What all earlier segments add up to is known from one small row per
segment, so each segment is summed by itself and starts where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sums_so_far(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """``df`` with running sums within ``keys``, each group sorted in one task; ``sums`` as for ``running_sums``."""
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(name) for name, c in sums.items()])


def running_sums(
    df: DataFrame, keys: list[str], segment: str, order: list[str], sums: dict[str, str]
) -> DataFrame:
    """``df`` with running sums within ``keys``, rows taken in the order of ``segment``, then ``order``.

    ``sums`` maps each new column to the column it adds up; NULLs add nothing.
    ``segment`` must not decrease as ``order`` grows. ``keys`` and ``segment`` must
    not be NULL. Tied rows each get a sum of their own, in any order.
    """
    parts = [*keys, segment]
    earlier = Window.partitionBy(*keys).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*parts)
        .agg(*[F.sum(column).alias(name) for name, column in sums.items()])
        .select(*parts, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in sums])
    )
    within = sums_so_far(df, parts, order, sums)
    return within.join(starts.hint("shuffle_hash"), parts).withColumns({n: F.col(n) + F.col(f"{n}_before") for n in sums}).drop(
        *[f"{name}_before" for name in sums]
    )
