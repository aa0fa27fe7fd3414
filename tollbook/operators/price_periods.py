"""Price histories as date ranges, so that each call meets one price at most.

A history lists prices with the day they start to apply. Here both histories
become one table with a row for every span of days in which an account's client
and carrier terms stay the same. The spans of an account do not overlap, so a
join on the account and the day finds at most one of them for a call and never
multiplies calls. An account has no more spans than calendar days with a price
change, however many calls it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.operators.cards import carrier_terms, client_terms, with_status

_CHANGE = ("account_id", "effective_from")


def price_periods(client_history: DataFrame, carrier_history: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """Terms in force per account from ``valid_from`` (included) to ``valid_until`` (excluded, NULL if open).

    ``client_from`` and ``carrier_from`` are the days on which the terms of either
    side started. Several rows of one account and day leave the price open, as
    repeated card rows do. Rows without a start day never apply.
    """
    client = client_terms(client_history.where("effective_from IS NOT NULL"), _CHANGE)
    carrier = carrier_terms(carrier_history.where("effective_from IS NOT NULL"), _CHANGE)
    changes = client.join(carrier.hint("shuffle_hash"), list(_CHANGE), "full_outer")
    by_day = Window.partitionBy("account_id").orderBy("effective_from")

    def latest(side: DataFrame, rows: str, start: str) -> F.Column:
        values = [F.col("effective_from").alias(start), *[F.col(c) for c in side.columns if c not in _CHANGE]]
        return F.last(F.when(F.col(rows).isNotNull(), F.struct(*values)), ignorenulls=True).over(by_day)

    spans = changes.select(
        "account_id",
        F.col("effective_from").alias("valid_from"),
        F.lead("effective_from").over(by_day).alias("valid_until"),
        latest(client, "client_rows", "client_from").alias("client"),
        latest(carrier, "carrier_rows", "carrier_from").alias("carrier"),
    )
    return with_status(spans.select("account_id", "valid_from", "valid_until", "client.*", "carrier.*"), vendor_rules)


def join_price_periods(calls: DataFrame, periods: DataFrame, day: F.Column) -> DataFrame:
    """``calls`` with the terms in force on ``day``; NULLs where the account has none yet.

    Tasks hold the periods and let the calls pass by unsorted.
    """
    calls, periods = calls.withColumn("call_day", day).alias("calls"), periods.alias("periods").hint("shuffle_hash")
    in_force = (
        (F.col("calls.account_id") == F.col("periods.account_id"))
        & (F.col("call_day") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("call_day") < F.col("valid_until")))
    )
    return calls.join(periods, in_force, "left").drop(F.col("periods.account_id"), "valid_from", "valid_until")
