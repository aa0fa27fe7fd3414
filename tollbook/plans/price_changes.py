"""Calls priced at the rates in force when they started, and what price changes did.

The rate cards hold one current price per account. These plans use the dated
histories behind the cards instead: each call is priced once, on the client and
carrier terms of its UTC day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.functions.timeparts import utc_date, utc_month
from tollbook.operators.broadcast import join_every_row, single_row_join
from tollbook.operators.price_periods import join_price_periods, price_periods
from tollbook.plans.ledger import LEDGER_COLUMNS, ok_calls, priced_calls, with_prices
from tollbook.sources.tables import MonthFile

DATED_LEDGER_COLUMNS = [*LEDGER_COLUMNS[:6], "client_from", "carrier_from", *LEDGER_COLUMNS[6:]]


def priced_at_start(
    calls: DataFrame,
    client_history: DataFrame,
    carrier_history: DataFrame,
    vendor_rules: DataFrame,
    day: dt.date | None = None,
) -> DataFrame:
    """``calls`` with terms, prices and status as of the UTC day each call started, or as of ``day``.

    Needs ``account_id``, ``duration_seconds``, ``called_from`` and ``call_start``;
    other columns are kept.
    """
    periods = price_periods(client_history, carrier_history, vendor_rules)
    as_of = utc_date(F.col("call_start")) if day is None else F.lit(day)
    return with_prices(join_price_periods(calls, periods, as_of))


def dated_ledger(
    staged: DataFrame, client_history: DataFrame, carrier_history: DataFrame, vendor_rules: DataFrame
) -> DataFrame:
    """The call ledger at dated prices: one row per staged call, with the days its prices took effect."""
    return priced_at_start(staged, client_history, carrier_history, vendor_rules).select(*DATED_LEDGER_COLUMNS)


def rebilling_adjustments(
    staged: DataFrame,
    client_rates: DataFrame,
    carrier_rates: DataFrame,
    client_history: DataFrame,
    carrier_history: DataFrame,
    vendor_rules: DataFrame,
) -> DataFrame:
    """Per customer and call month: billed on the current card, due at dated prices, and the difference.

    Calls have no identifier to join two ledgers on, so each call takes its card
    price along while it is priced again. A call without a dated price stays as billed.
    """
    billed = priced_calls(staged, client_rates, carrier_rates, vendor_rules).select(
        "customer",
        "account_id",
        "duration_seconds",
        "called_from",
        "call_start",
        rating.exact(F.coalesce("revenue", F.lit(0))).alias("billed"),
    )
    both = priced_at_start(billed, client_history, carrier_history, vendor_rules).select(
        "customer",
        utc_month(F.col("call_start")).alias("call_month"),
        "billed",
        "revenue",
        F.coalesce("revenue", "billed").alias("due"),
    )
    sums = both.groupBy("customer", "call_month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("revenue").isNull(), F.lit(1))).alias("unpriced_calls"),
        F.count(F.when(F.col("billed") != F.col("due"), F.lit(1))).alias("changed_calls"),
        rating.money(F.sum("billed")).alias("billed"),
        rating.money(F.sum("due")).alias("due"),
    )
    return sums.withColumn("adjustment", (F.col("due") - F.col("billed")).cast(rating.MONEY))


def price_change_effect(ledger: DataFrame) -> DataFrame:
    """Traffic and margin of each account before and after every client price change.

    ``ledger`` is priced at dated prices with the client rates kept. A price period
    is compared with the nearest earlier one that has billable calls. Calls are
    added up by day first, so a large account never meets in one task.
    """
    days = ok_calls(ledger).groupBy("account_id", "client_from", "call_day").agg(
        F.first("client_mobile_rate").alias("mobile_rate"),
        F.first("client_landline_rate").alias("landline_rate"),
        F.sum("client_minutes").alias("minutes"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
    )
    periods = days.groupBy("account_id", "client_from").agg(
        F.first("mobile_rate").alias("mobile_rate"),
        F.first("landline_rate").alias("landline_rate"),
        (F.sum("minutes") / F.count(F.lit(1))).alias("minutes_per_day"),
        rating.margin_pct(rating.exact(F.sum("revenue")), rating.exact(F.sum("cost")), decimals=6).alias("margin"),
    )
    measures = ["mobile_rate", "landline_rate", "minutes_per_day", "margin"]
    by_start = Window.partitionBy("account_id").orderBy("client_from")
    compared = periods.withColumn("before", F.lag(F.struct(*measures)).over(by_start)).where("before IS NOT NULL")
    return compared.select(
        "account_id",
        F.col("client_from").alias("changed_on"),
        *[c for m in measures for c in (F.col(f"before.{m}").alias(f"{m}_before"), F.col(m).alias(f"{m}_after"))],
    )


def profit_change_bridge(
    staged: DataFrame,
    client_history: DataFrame,
    carrier_history: DataFrame,
    vendor_rules: DataFrame,
    months: tuple[MonthFile, ...],
) -> DataFrame:
    """Why each customer's gross profit changed from one month to the next.

    Each billable call is also priced at the terms of the quarter's first day. What
    it earns at those terms is traffic; the rest is the effect of client prices and
    of carrier terms since. One row per customer and month after the first.
    """
    histories = (client_history, carrier_history, vendor_rules)
    base = priced_at_start(staged, *histories, day=months[0].month_start).select(
        *staged.columns, F.col("revenue").alias("base_revenue"), F.col("cost").alias("base_cost")
    )
    calls = ok_calls(priced_at_start(base, *histories))

    def pair(actual: str, at_base: str) -> tuple[F.Column, F.Column]:
        own = F.coalesce(F.col(actual), F.lit(0))
        known = F.col(actual).isNotNull() & F.col(at_base).isNotNull()
        return own, F.when(known, F.col(at_base)).otherwise(own)

    (revenue, base_revenue), (cost, base_cost) = pair("revenue", "base_revenue"), pair("cost", "base_cost")
    parts = {"traffic": base_revenue - base_cost, "price": revenue - base_revenue, "carrier": base_cost - cost}
    sums = calls.groupBy("customer", F.trunc("call_day", "month").alias("month")).agg(
        *[F.sum(value).alias(name) for name, value in parts.items()]
    )
    # A month's sums count for itself and against the month after it.
    signs = F.explode(F.array(F.struct(F.lit(0).alias("later"), F.lit(1).alias("sign")), F.struct(F.lit(1).alias("later"), F.lit(-1).alias("sign"))))
    effects = (
        sums.select("*", signs.alias("s"))
        .groupBy("customer", F.add_months("month", F.col("s.later")).alias("month"))
        .agg(*[rating.money(F.sum(F.col(name) * F.col("s.sign"))).alias(f"{name}_effect") for name in parts])
        .where(F.col("month").isin([m.month_start for m in months[1:]]))
    )
    names = [f"{name}_effect" for name in parts]
    return effects.select(
        "customer",
        F.date_format("month", "yyyy-MM").alias("call_month"),
        *names,
        sum((F.col(n) for n in names[1:]), F.col(names[0])).cast(rating.MONEY).alias("profit_change"),
    )


def price_response(ledger: DataFrame) -> DataFrame:
    """One row: how much traffic answers to prices, learned from the price changes in ``ledger``.

    ``price_response`` is the slope between the relative change of a client price
    and that of the minutes per day, over all accounts and both origin classes: -0.4
    means that a price 10% higher goes with about 4% fewer minutes. It is 0 if no
    change can be compared. ``price_changes`` is how many could.
    """
    mobile = rating.is_mobile(F.col("called_from"))
    rate = F.when(mobile, F.col("client_mobile_rate")).otherwise(F.col("client_landline_rate"))
    days = ok_calls(ledger).groupBy("account_id", mobile.alias("mobile"), "client_from", "call_day").agg(
        F.first(rate).alias("rate"), F.sum("client_minutes").alias("minutes")
    )
    # Days without calls count too: minutes are spread over the period's span of call days.
    span = F.datediff(F.max("call_day"), F.min("call_day")) + F.lit(1)
    periods = days.groupBy("account_id", "mobile", "client_from").agg(
        F.log(F.first("rate").cast("double")).alias("rate"), F.log(F.sum("minutes") / span).alias("minutes")
    )
    before = Window.partitionBy("account_id", "mobile").orderBy("client_from")
    changes = periods.select(
        (F.col("rate") - F.lag("rate").over(before)).alias("rate"), (F.col("minutes") - F.lag("minutes").over(before)).alias("minutes")
    ).where("rate != 0 AND minutes IS NOT NULL")
    return changes.agg(
        F.coalesce(F.regr_slope("minutes", "rate"), F.lit(0.0)).alias("price_response"), F.count(F.lit(1)).alias("price_changes")
    )


def price_response_forecast(ledger: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Billing, cost and margin under each rate scenario when clients call less or more as prices change.

    ``planned_billing`` is what the scenario would bill if traffic stayed the same.
    """
    mobile = rating.is_mobile(F.col("called_from"))
    sums = ok_calls(ledger).groupBy(mobile.alias("mobile")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("revenue", "cost")]
    )
    cases = join_every_row(single_row_join(sums, price_response(ledger)), scenarios)

    def factor(side: str) -> F.Column:
        change = F.when(F.col("mobile"), F.col(f"{side}_mobile")).otherwise(F.col(f"{side}_landline"))
        return F.lit(1.0) + change.cast("double")

    # A service that becomes free has no finite response; its traffic stays as it is.
    traffic = F.when(factor("client") > 0, F.pow(factor("client"), F.col("price_response"))).otherwise(F.lit(1.0))
    totals = cases.groupBy("scenario", "price_response", "price_changes").agg(
        F.sum(F.col("revenue") * factor("client")).alias("planned"),
        F.sum(F.col("revenue") * factor("client") * traffic).alias("billing"),
        F.sum(F.col("cost") * factor("carrier") * traffic).alias("cost"),
    )
    planned, billing, cost = (rating.money(F.col(c).cast(rating.EXACT)) for c in ("planned", "billing", "cost"))
    return totals.select(
        "scenario",
        F.round("price_response", 4).alias("price_response"),
        "price_changes",
        planned.alias("planned_billing"),
        billing.alias("total_billing"),
        cost.alias("total_cost"),
        rating.margin_pct(billing, cost).alias("gross_margin_percentage"),
    )
