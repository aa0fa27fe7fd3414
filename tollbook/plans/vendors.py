"""Vendor cost optimisation: carrier offers, repricing and reallocation.

Repricing an account under another vendor needs that vendor's billed seconds
for every call. Rather than pairing every call with every offer, the jobs start
from ``ledger.account_traffic``, the calls counted per (account, duration, origin
class), and each group is priced under every rule of the small, size-checked
``vendor_rules`` table. An offer's cost is
then ``mobile seconds x offer mobile rate + other seconds x offer landline
rate``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.operators.broadcast import bounded_broadcast, join_every_row, single_row_join


def vendor_offers(carrier_rates: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """Each ruled vendor's best rate pair per (carrier country, number type).

    The best row has the lowest mobile + landline rate, then the lowest
    mobile rate; ``offering_accounts`` counts the distinct accounts of all the
    group's rows.
    """
    rules = bounded_broadcast(vendor_rules.select("vendor").distinct())
    rows = carrier_rates.join(rules, "vendor", "left_semi").where(
        F.col("country").isNotNull()
        & F.col("number_type").isNotNull()
        & F.col("mobile_rate").isNotNull()
        & F.col("landline_rate").isNotNull()
    )
    best = F.min(
        F.struct(
            (F.col("mobile_rate") + F.col("landline_rate")).alias("total"),
            F.col("mobile_rate").alias("mobile_rate"),
            F.col("landline_rate").alias("landline_rate"),
        )
    )
    grouped = rows.groupBy("country", "number_type", "vendor").agg(
        best.alias("best"), F.countDistinct("account_id").alias("offering_accounts")
    )
    return grouped.select(
        "country",
        "number_type",
        "vendor",
        F.col("best.mobile_rate").alias("mobile_rate"),
        F.col("best.landline_rate").alias("landline_rate"),
        F.col("offering_accounts").cast("long"),
    )


def offer_costs(traffic: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """Per account with billable calls and vendor with a rule: the account's present
    terms, and ``offer_cost`` of its calls under that vendor's offer (NULL: no offer)."""
    rules = vendor_rules.select(
        F.col("vendor").alias("offer_vendor"),
        F.col("minimum_seconds").alias("offer_minimum"),
        F.col("step_seconds").alias("offer_step"),
        F.col("direction").alias("offer_direction"),
    )
    billed = F.col("calls") * rating.billed_seconds(
        F.col("duration_seconds"), F.col("offer_minimum"), F.col("offer_step"), F.col("offer_direction")
    )
    mobile = rating.is_mobile(F.col("called_from"))
    seconds = join_every_row(traffic, rules).groupBy("account_id", "offer_vendor").agg(
        F.max("vendor").alias("vendor"),
        F.max("carrier_country").alias("carrier_country"),
        F.max("number_type").alias("number_type"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("current_cost"),
        F.sum(F.when(mobile, billed).otherwise(F.lit(0))).alias("mobile_seconds"),
        F.sum(F.when(~mobile, billed).otherwise(F.lit(0))).alias("other_seconds"),
    )
    offers = vendor_offers(carrier_rates, vendor_rules).select(
        F.col("country").alias("carrier_country"),
        "number_type",
        F.col("vendor").alias("offer_vendor"),
        "mobile_rate",
        "landline_rate",
    )
    cost = F.col("mobile_seconds") * F.col("mobile_rate") + F.col("other_seconds") * F.col("landline_rate")
    return seconds.join(offers, ["carrier_country", "number_type", "offer_vendor"], "left").withColumn(
        "offer_cost", rating.exact(cost)
    )


def cheapest_terms(traffic: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """Per account with billable calls: its present terms, the cheapest of them and
    every matching offer (present terms win ties, then the smaller vendor name),
    and the saving."""
    offer = F.struct(F.col("offer_cost").alias("cost"), F.col("offer_vendor").alias("vendor"))
    # Present terms are the same in all rows of an account.
    same = ["vendor", "carrier_country", "number_type", "revenue", "current_cost"]
    best = offer_costs(traffic, carrier_rates, vendor_rules).groupBy("account_id").agg(
        *[F.max(c).alias(c) for c in same], F.min(F.when(F.col("offer_cost").isNotNull(), offer)).alias("o")
    )
    current = rating.exact(F.col("current_cost"))
    offer_wins = F.col("o").isNotNull() & (F.col("o.cost") < current)
    best_cost = F.when(offer_wins, F.col("o.cost")).otherwise(current)
    return best.select(
        "account_id",
        "vendor",
        "carrier_country",
        "number_type",
        "revenue",
        current.alias("current_cost"),
        F.when(offer_wins, F.col("o.vendor")).otherwise(F.col("vendor")).alias("best_vendor"),
        rating.exact(best_cost).alias("best_cost"),
        rating.exact(current - best_cost).alias("saving"),
    )


def cheapest_vendor(traffic: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """``cheapest_terms`` without the attributes of the account."""
    return cheapest_terms(traffic, carrier_rates, vendor_rules).select(
        "account_id", "vendor", "current_cost", "best_vendor", "best_cost", "saving"
    )


def vendor_reallocation_plan(
    traffic: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame, target: Decimal = Decimal("0.75")
) -> DataFrame:
    """Which traffic to move from which vendor to which, biggest saving first, until
    the overall margin reaches ``target``.

    A row is a move: the accounts of one carrier country, number type and vendor whose
    cheapest terms are those of ``to_vendor``. ``selected`` marks the moves needed to
    reach the target, in order of ``priority``: all of them if it is out of reach, none
    if it is met already. ``margin_after_pct`` is the overall margin after this move
    and those before it. The order runs over moves, whose number depends on countries,
    number types and vendors, not on calls.
    """
    keys = ["carrier_country", "number_type", "from_vendor", "to_vendor"]
    best = cheapest_terms(traffic, carrier_rates, vendor_rules)
    flows = best.groupBy(*keys[:2], F.col("vendor").alias(keys[2]), F.col("best_vendor").alias(keys[3])).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("revenue").alias("revenue"),
        F.sum("current_cost").alias("current_cost"),
        F.sum("best_cost").alias("planned_cost"),
        F.sum("saving").alias("saving"),
    )
    totals = flows.agg(F.sum("revenue").alias("all_revenue"), F.sum("current_cost").alias("all_cost"))
    moves = flows.where(F.col("saving") > F.lit(0))
    order = Window.orderBy(F.col("saving").desc(), *[F.col(k).asc_nulls_last() for k in keys])
    ranked = single_row_join(moves, totals).select(
        "*",
        F.row_number().over(order).alias("priority"),
        F.sum("saving").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("saved"),
    )
    needed = F.col("all_cost") - F.lit(Decimal(1) - target) * F.col("all_revenue")
    return ranked.select(
        *keys,
        F.col("accounts").cast("long"),
        rating.money(F.col("current_cost")).alias("current_cost"),
        rating.money(F.col("planned_cost")).alias("planned_cost"),
        rating.money(F.col("saving")).alias("saving"),
        F.col("priority").cast("int"),
        rating.margin_pct(
            rating.money(F.col("all_revenue")), rating.money(F.col("all_cost") - F.col("saved"))
        ).alias("margin_after_pct"),
        (F.col("saved") - F.col("saving") < needed).alias("selected"),
    )


RULE = ["minimum_seconds", "step_seconds", "direction"]


def rule_variants(vendor_rules: DataFrame) -> DataFrame:
    """Every combination of a minimum, a step and a direction that some vendor has, as ``other_*``."""
    minimums, steps, directions = (vendor_rules.select(F.col(c).alias(f"other_{c}")).distinct() for c in RULE)
    return join_every_row(join_every_row(minimums, steps), directions)


def vendor_rule_sensitivity(traffic: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """What each vendor's billable calls would cost under every rounding rule.

    The rules are all combinations of a minimum, a step and a direction that some
    vendor has. Rates stay as they are. ``cost_change`` compares with the vendor's own rule.
    """
    others = rule_variants(vendor_rules)
    own = [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in RULE]
    counted = traffic.groupBy("vendor", *RULE, "duration_seconds", "carrier_rate").agg(F.sum("calls").alias("calls"))
    billed = F.col("calls") * rating.billed_seconds(F.col("duration_seconds"), *[F.col(f"other_{c}") for c in RULE])
    sums = (
        join_every_row(counted, others)
        .groupBy("vendor", *[f"other_{c}" for c in RULE], (own[0] & own[1] & own[2]).alias("is_current"))
        .agg(
            F.sum(billed).alias("billed_seconds"),
            rating.money(F.coalesce(F.sum(rating.exact(billed * F.col("carrier_rate"))), F.lit(0))).alias("total_cost"),
        )
    )
    own_cost = F.max(F.when(F.col("is_current"), F.col("total_cost"))).over(Window.partitionBy("vendor"))
    return sums.select(
        "vendor",
        *[F.col(f"other_{c}").alias(c) for c in RULE],
        "is_current",
        F.col("billed_seconds").cast("long"),
        "total_cost",
        (F.col("total_cost") - own_cost).cast(rating.MONEY).alias("cost_change"),
    )
