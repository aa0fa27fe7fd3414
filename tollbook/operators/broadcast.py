"""Broadcast only what is proven small.

Fixed lookup tables (vendor rules, rate scenarios) are tiny by nature, but
they are still data: ``bounded_broadcast`` counts the rows first and only adds
the broadcast hint when the count is under the bound. Above it the frame is
returned unhinted, so the planner falls back to a shuffle join instead of
shipping an unbounded table to every executor. Rate cards are never hinted;
they grow with the number of accounts and are left to the planner's size
statistics and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def join_every_row(df: DataFrame, table: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Every row of ``df`` with every row of a small fixed table.

    Raises ValueError if ``table`` has more than ``max_rows`` rows: there is no
    key to shuffle by, so the join would grow with the product of both sides.
    """
    if table.limit(max_rows + 1).count() > max_rows:
        raise ValueError(f"a table joined without a key may have {max_rows} rows at most; this one has more: {table.columns}")
    return df.join(F.broadcast(table), how="inner", on=F.lit(True))


def single_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (grand totals) to every row.

    ``one_row`` must be a global aggregate (``df.agg(...)`` with no grouping),
    which has exactly one row by construction, so the broadcast is bounded.
    """
    return df.join(F.broadcast(one_row), how="inner", on=F.lit(True))
