"""Itemised client statements: every billed call on a numbered line with the running balance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.timeparts import MICROS_PER_HOUR, utc_month
from tollbook.operators.running import running_sums, sums_so_far
from tollbook.plans.ledger import ok_calls


#: Calls in a month above which a client's statement is numbered by several tasks.
LONG_STATEMENT = 500_000


def client_statements(
    calls: DataFrame, price: Callable[[DataFrame], DataFrame] = lambda ledger: ledger, long_statement: int = LONG_STATEMENT
) -> DataFrame:
    """One line per billable call, numbered within its customer and call month.

    Lines follow the start of the call, then account, duration and origin, NULLs
    first. ``balance`` is the unrounded sum of the charges so far. ``price`` turns
    ``calls`` into ledger rows (default: they are ledger rows). Statements of more
    than ``long_statement`` calls are numbered hour by hour, so a client with
    millions of calls takes many tasks.
    """
    month = utc_month(F.col("call_start"))
    sizes = calls.groupBy(F.col("customer").alias("client"), month.alias("month")).agg(F.count(F.lit(1)).alias("calls"))
    # At most one statement in long_statement calls, so the table is small.
    long = F.broadcast(sizes.where(F.col("calls") > F.lit(long_statement)).select("client", "month"))
    is_long = (F.col("customer") == F.col("client")) & (month == F.col("month"))

    keys, sums = ["customer", "call_month"], {"line_no": "line", "balance": "charge"}
    order = ["call_start", "account_id", "duration_seconds", "called_from"]
    by_hour = running_sums(_lines(price(calls.join(long, is_long, "left_semi"))), keys, "hour", order, sums)
    at_once = sums_so_far(_lines(price(calls.join(long, is_long, "left_anti"))), keys, order, sums)
    numbered = at_once.unionByName(by_hour)
    return numbered.select(
        "customer",
        "call_month",
        "line_no",
        "call_start",
        "account_id",
        "called_from",
        "duration_seconds",
        "client_minutes",
        "charge",
        F.col("balance").cast("decimal(38,6)"),
    )


def _lines(ledger: DataFrame) -> DataFrame:
    return ok_calls(ledger).select(
        "customer",
        utc_month(F.col("call_start")).alias("call_month"),
        F.floor(F.unix_micros("call_start") / F.lit(MICROS_PER_HOUR)).alias("hour"),
        "call_start",
        "account_id",
        "called_from",
        "duration_seconds",
        "client_minutes",
        F.col("revenue").alias("charge"),
        F.lit(1).alias("line"),
    )
