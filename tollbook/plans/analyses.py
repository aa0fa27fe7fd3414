"""Ledger analyses: margins by dimension, pivots, rate scenarios, targets, rankings.

All of them read ``ok`` ledger rows, count every call once, round totals once
and take margins from the rounded totals. Scenario analyses use that charges
are linear in the rate: revenue and cost are split once into mobile and other
parts, and any number of scenarios is then a projection of those four sums.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.operators.broadcast import join_every_row
from tollbook.plans.ledger import ok_calls
from tollbook.plans.margins import margin_by, with_margin

TOTAL_LABEL = "*ALL*"


def ledger_margin(ledger: DataFrame, dims: list[str]) -> DataFrame:
    """Gross margin per ``dims`` with each call counted once."""
    return margin_by(ledger, dims)


def ledger_margin_by_account(traffic: DataFrame) -> DataFrame:
    """Gross margin per account, named by its smallest customer string."""
    sums = traffic.groupBy("account_id").agg(
        F.min("customer").alias("customer"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum("calls").alias("calls"),
    )
    return with_margin(sums, ["account_id", "customer"])


# ------------------------------------------------------------------ pivots


def _cell(revenue: F.Column, cost: F.Column) -> F.Column:
    billing = rating.money(revenue)
    return rating.margin_pct(billing, rating.money(cost))


def margin_pivot_vendor_by_origin(ledger: DataFrame) -> DataFrame:
    """Margin per vendor (rows, plus a NULL-vendor total row) and origin class
    (columns mobile, landline and total), each cell from its own amounts."""
    ok = ok_calls(ledger).withColumn("m", rating.is_mobile(F.col("called_from")))

    def part(flag):
        rev = F.sum(F.when(F.col("m") == F.lit(flag), F.col("revenue")))
        cost = F.sum(F.when(F.col("m") == F.lit(flag), F.col("cost")))
        return rev, cost

    (mr, mc), (lr, lc) = part(True), part(False)
    grouped = ok.rollup("vendor").agg(
        mr.alias("mr"), mc.alias("mc"), lr.alias("lr"), lc.alias("lc"),
        F.sum("revenue").alias("tr"), F.sum("cost").alias("tc"),
    )
    return grouped.select(
        "vendor",
        _cell(F.col("mr"), F.col("mc")).alias("mobile_margin"),
        _cell(F.col("lr"), F.col("lc")).alias("landline_margin"),
        _cell(F.col("tr"), F.col("tc")).alias("total_margin"),
    )


def margin_pivot_country_by_month(ledger: DataFrame, periods: list[str]) -> DataFrame:
    """Billing and margin per client country (plus a '*ALL*' total row) and
    file period (plus a total column). ``periods`` are the column values in
    order, passed explicitly so no job is needed to discover them."""
    ok = ok_calls(ledger)
    aggs = []
    for p in periods:
        in_p = F.col("period") == F.lit(p)
        aggs += [
            F.sum(F.when(in_p, F.col("revenue"))).alias(f"r_{p}"),
            F.sum(F.when(in_p, F.col("cost"))).alias(f"c_{p}"),
            F.count(F.when(in_p, F.lit(1))).alias(f"n_{p}"),
        ]
    aggs += [F.sum("revenue").alias("r_all"), F.sum("cost").alias("c_all"), F.count(F.lit(1)).alias("n_all")]
    grouped = ok.rollup("country").agg(*aggs, F.grouping("country").alias("is_total"))
    label = F.when(F.col("is_total") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("country"))

    def cells(key):
        has = F.col(f"n_{key}") > 0
        billing = F.when(has, rating.money(F.col(f"r_{key}")))
        margin = F.when(has, rating.margin_pct(billing, rating.money(F.col(f"c_{key}"))))
        return billing, margin

    billing_cols, margin_cols = [], []
    for p in periods:
        b, m = cells(p)
        billing_cols.append(b.alias(f"{p.lower()}_billing"))
        margin_cols.append(m.alias(f"{p.lower()}_margin"))
    tb, tm = cells("all")
    return grouped.select(
        label.alias("country"), *billing_cols, tb.alias("total_billing"), *margin_cols, tm.alias("total_margin")
    )


# --------------------------------------------------------------- scenarios


def _split_sums(ledger: DataFrame, dims: list[str]) -> DataFrame:
    """Unrounded revenue and cost split into mobile and other origins.

    NULL amounts are skipped, so a part with no priced call sums to 0 rather
    than NULL and one unpriced call cannot blank out a whole group.
    """
    m = rating.is_mobile(F.col("called_from"))

    def part(flag, column):
        return F.coalesce(F.sum(F.when(flag, F.col(column)).otherwise(F.lit(0))), F.lit(0))

    return ok_calls(ledger).groupBy(*dims).agg(
        part(m, "revenue").alias("rm"),
        part(~m, "revenue").alias("rl"),
        part(m, "cost").alias("cm"),
        part(~m, "cost").alias("cl"),
    )


def rate_change_impact(ledger: DataFrame, scenarios: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Billing, cost and margin under each rate scenario, per ``dims``, with
    the change against current rates."""
    dims = dims or []
    sums = _split_sums(ledger, dims)
    one = F.lit(1)
    with_s = join_every_row(sums, scenarios)
    # Sums are narrowed to decimal(24,6) so that the products with the
    # decimal(7,4) changes keep all ten decimals before the final rounding.
    rm, rl, cm, cl = (F.col(c).cast("decimal(24,6)") for c in ("rm", "rl", "cm", "cl"))
    billing = rating.money(rm * (one + F.col("client_mobile")) + rl * (one + F.col("client_landline")))
    cost = rating.money(cm * (one + F.col("carrier_mobile")) + cl * (one + F.col("carrier_landline")))
    base_billing = rating.money(rm + rl)
    base_cost = rating.money(cm + cl)
    margin = rating.margin_pct(billing, cost)
    base_margin = rating.margin_pct(base_billing, base_cost)
    return with_s.select(
        "scenario",
        *dims,
        billing.alias("total_billing"),
        cost.alias("total_cost"),
        margin.alias("gross_margin_percentage"),
        (billing - base_billing).cast(rating.MONEY).alias("billing_delta"),
        (margin - base_margin).cast(rating.MONEY).alias("margin_delta"),
    )


def margin_target_check(impact: DataFrame, target_pct: Decimal = Decimal("75.00")) -> DataFrame:
    """Whether each scenario reaches the margin target, and by how much."""
    gap = (F.col("gross_margin_percentage") - F.lit(target_pct)).cast(rating.MONEY)
    return impact.select(
        "scenario",
        "total_billing",
        "total_cost",
        "gross_margin_percentage",
        gap.alias("gap"),
        (gap >= F.lit(0)).alias("meets_target"),
    )


SCOPES = ("both", "mobile", "landline")


def required_rate_increase(
    ledger: DataFrame, target: Decimal = Decimal("0.75"), dims: list[str] | None = None
) -> DataFrame:
    """Client rate increase, in basis points, that lifts margin to ``target``.

    For revenue R, cost C and in-scope revenue Rs, the increase x (a fraction)
    must satisfy R + x Rs - C >= t (R + x Rs), i.e. x >= (C - (1-t) R) /
    ((1-t) Rs). It is rounded up to a whole basis point, exactly; 0 when the
    target is met already and NULL when there is no revenue in scope.
    Amounts are sized so that no decimal product drops a digit: sums keep 6
    decimals and the target at most 4.
    """
    dims = dims or []
    sums = _split_sums(ledger, dims)
    amount = "decimal(24,6)"
    keep = F.lit(Decimal(1) - target).cast("decimal(5,4)")
    rm, rl = F.col("rm").cast(amount), F.col("rl").cast(amount)
    r = (rm + rl).cast(amount)
    c = (F.col("cm") + F.col("cl")).cast(amount)
    met = (r - c) >= F.lit(target).cast("decimal(5,4)") * r
    shortfall = (c - keep * r) * F.lit(Decimal(10000))
    rows = []
    for scope in SCOPES:
        rs = r if scope == "both" else (rm if scope == "mobile" else rl)
        bp = rating.ceil_div_positive(shortfall, keep * rs)
        value = F.when(met, F.lit(0)).when(rs > F.lit(0), bp)
        rows.append(F.struct(F.lit(scope).alias("scope"), value.cast("long").alias("increase_bp")))
    exploded = sums.select(*dims, F.explode(F.array(*rows)).alias("r"))
    return exploded.select(*dims, "r.scope", "r.increase_bp")


# ---------------------------------------------------------------- rankings


def _profit_table(ledger: DataFrame, dims: list[str]) -> DataFrame:
    sums = ok_calls(ledger).groupBy(*dims).agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost")
    )
    billing = rating.money(F.col("revenue"))
    cost = rating.money(F.col("cost"))
    return sums.select(
        *dims,
        billing.alias("total_billing"),
        cost.alias("total_cost"),
        rating.margin_pct(billing, cost).alias("gross_margin_percentage"),
        (F.col("revenue") - F.col("cost")).alias("profit_exact"),
        rating.money(F.col("revenue") - F.col("cost")).alias("gross_profit"),
    )


def _ranked(table: DataFrame, name: str, partition: list[str]) -> DataFrame:
    order = [F.col("profit_exact").desc(), F.col(name).asc_nulls_last()]
    w = Window.partitionBy(*partition).orderBy(*order)
    return table.withColumn("rank", F.row_number().over(w)).drop("profit_exact")


def profit_ranking(ledger: DataFrame, dim: str, within: list[str] | None = None, top: int | None = None) -> DataFrame:
    """Rank ``dim`` by gross profit (descending, then name, NULL last),
    restarting within ``within``. With ``top``, only ranks 1..top of a global
    ranking are kept; the top is taken by a distributed top-k first, so the
    final window sees at most ``top`` rows."""
    within = within or []
    table = _profit_table(ledger, [*within, dim])
    if top is not None and not within:
        table = table.orderBy(F.col("profit_exact").desc(), F.col(dim).asc_nulls_last()).limit(top)
    return _ranked(table, dim, within)
