"""The legacy billing reports, reproduced exactly as they compute.

The legacy margin reports build two kinds of subtotal from the staged calls:

* **B**, rounded client billing per (customer, account, client country) -
  ``account_billing``;
* **C**, rounded carrier cost per (customer, account, duration, origin,
  vendor, carrier country, carrier rates) - ``vendor_cost_groups``;

and then pair *every* B row with *every* C row of the same customer name. A
customer with ``nB`` billing rows and ``nC`` cost rows thus has its billing
counted ``nC`` times and its cost ``nB`` times. The reports keep that overcount
on purpose, so their figures match what the business has been shown; the
ledger analyses give the once-per-call figures.

Nothing here materialises the pairs. Each side is first reduced to one row
per customer and report dimension holding the sum ``S`` of its subtotals and
its row count ``n``; joining the two reduced sides on the customer and summing
``S_B * n_C`` and ``S_C * n_B`` gives exactly the pair sums (eager
aggregation). A hot customer therefore costs one row, not ``nB * nC``.

Likewise every join with a rate card happens after the calls are
pre-aggregated to the columns the report groups by: client charges are
linear in the minutes, and carrier groups are keyed by the duration anyway, so
the calls of a hot account collapse to a few rows before any shuffle. Several
reports of the same calls can share that step: wherever a function takes staged
calls it also takes their ``call_groups``. The reports can share their
``subtotals`` too, and where billing is added up, its exact charges stand in for
the calls.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.plans.ledger import ok_calls, priced_calls

_B_KEYS = ["customer", "account_id", "country"]
_C_KEYS = [
    "customer",
    "account_id",
    "duration_seconds",
    "called_from",
    "vendor",
    "carrier_country",
    "landline_rate",
    "mobile_rate",
]


GROUP_KEYS = ["customer", "account_id", "duration_seconds", "called_from"]


def call_groups(staged: DataFrame) -> DataFrame:
    """The number of ``calls`` that every report prices alike."""
    return staged.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("calls"))


# ---------------------------------------------------------------- billing side


def _client_charge_partials(staged: DataFrame, by: list[str]) -> DataFrame:
    """Calls reduced to summed client minutes per ``by`` and origin class."""
    calls = F.col("calls") if "calls" in staged.columns else F.lit(1)
    return staged.groupBy(*by, rating.is_mobile(F.col("called_from")).alias("is_mobile")).agg(
        F.sum(calls * rating.client_minutes(F.col("duration_seconds"))).alias("minutes"),
        F.sum(calls).alias("calls"),
    )


def _priced_partials(staged: DataFrame, client_rates: DataFrame, by: list[str]) -> DataFrame:
    """Partials joined to every client card row of their account (inner; a
    repeated card row counts the calls again), with the summed charge.

    Rows that carry their exact ``charge`` are priced already."""
    if "charge" in staged.columns:
        return staged
    partials = _client_charge_partials(staged, by)
    joined = partials.join(client_rates, "account_id")
    rate = F.when(F.col("is_mobile"), F.col("mobile_rate")).otherwise(F.col("landline_rate"))
    return joined.withColumn("charge", F.col("minutes") * rate)


def billing_by_client(staged: DataFrame, client_rates: DataFrame) -> DataFrame:
    """Client billing per customer name over all its accounts, rounded once."""
    priced = _priced_partials(staged, client_rates, ["customer", "account_id"])
    return priced.groupBy("customer").agg(rating.money(F.sum("charge")).alias("total_billing"))


def account_billing(
    staged: DataFrame, client_rates: DataFrame, by_origin: bool = False, with_exact: bool = False
) -> DataFrame:
    """B: rounded client billing per customer, account and client country
    (and raw origin when ``by_origin``), with the joined call rows and, when
    ``with_exact``, the unrounded ``charge``."""
    extra = ["called_from"] if by_origin else []
    priced = _priced_partials(staged, client_rates, ["customer", "account_id", *extra])
    return priced.groupBy(*_B_KEYS, *extra).agg(
        rating.money(F.sum("charge")).alias("total_billing"),
        F.sum("calls").cast("long").alias("calls"),
        *([F.sum("charge").alias("charge")] if with_exact else []),
    )


# ------------------------------------------------------------------- cost side


def vendor_cost_groups(
    staged: DataFrame, carrier_rates: DataFrame, by_number_type: bool = False, with_exact: bool = False
) -> DataFrame:
    """C: rounded carrier cost per the eight legacy keys (plus number type).

    Billed seconds follow the rules the legacy reports hard-code by vendor
    name; other vendors and NULL durations cost NULL. Repeated card rows are
    counted before the join, so each pair of a call group and a distinct card
    row is a cost group, and the call groups need not be grouped again.
    """
    partials = staged if "calls" in staged.columns else call_groups(staged)
    keys = _C_KEYS + (["number_type"] if by_number_type else [])
    card = carrier_rates.withColumnRenamed("country", "carrier_country").groupBy(
        "account_id", *[k for k in keys if k not in GROUP_KEYS]
    )
    joined = partials.join(card.agg(F.count(F.lit(1)).alias("card_rows")).hint("shuffle_hash"), "account_id")
    billed = rating.rule_billed_seconds(F.col("vendor"), F.col("duration_seconds"))
    rate = rating.rate_for_origin(F.col("called_from"), F.col("mobile_rate"), F.col("landline_rate"))
    calls = F.col("calls") * F.col("card_rows")
    cost = rating.exact(calls * billed * rate)
    out = [*keys, rating.money(cost).alias("vendor_cost"), calls.alias("calls")]
    if with_exact:
        out.append(cost.alias("exact_cost"))
    return joined.select(*out)


def cost_by_vendor(staged: DataFrame, carrier_rates: DataFrame, shared: Subtotals | None = None) -> DataFrame:
    """Carrier cost per vendor: the rounded cost groups summed and rounded."""
    costs = shared.costs if shared else _cost_side(vendor_cost_groups(staged, carrier_rates), ["vendor"])
    return costs.groupBy("vendor").agg(rating.money(F.sum("s_cost")).alias("total_cost"))


# ------------------------------------------------------------- pairing (fan-out)


def _billing_side(b_rows: DataFrame, dims: list[str]) -> DataFrame:
    return b_rows.groupBy("customer", *dims).agg(
        F.sum("total_billing").alias("s_billing"), F.count(F.lit(1)).alias("n_billing")
    )


def _cost_side(c_rows: DataFrame, dims: list[str]) -> DataFrame:
    return c_rows.groupBy("customer", *dims).agg(
        F.sum("vendor_cost").alias("s_cost"), F.count(F.lit(1)).alias("n_cost")
    )


class Subtotals(NamedTuple):
    """What the margin reports of the same calls have in common."""

    billing: DataFrame  # B
    costs: DataFrame  # sum and number of the C rows per customer and vendor
    origin_billing: DataFrame  # B split by raw origin
    type_costs: DataFrame  # sum and number of the C rows per customer and number type, split by the latter


def subtotals(staged: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame) -> Subtotals:
    return Subtotals(
        account_billing(staged, client_rates),
        _cost_side(vendor_cost_groups(staged, carrier_rates), ["vendor"]),
        account_billing(staged, client_rates, by_origin=True),
        _cost_side(vendor_cost_groups(staged, carrier_rates, by_number_type=True), ["number_type"]),
    )


def kept_subtotals(
    groups: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame, keep: Callable[[DataFrame, str], DataFrame]
) -> Subtotals:
    """The ``subtotals`` of call groups as tables for several reports; ``keep`` writes one under a name and reads it back.

    The groups are priced once on the client card, for the billing by origin that the other billing adds up. Both kinds
    of costs are written together, so that the groups are dealt out to the accounts once.
    """
    origin_billing = keep(account_billing(groups, client_rates, by_origin=True, with_exact=True), "origin_billing")
    sums = subtotals(groups, client_rates, carrier_rates)
    split = {"vendor": sums.costs, "number_type": sums.type_costs}
    per_vendor, per_type = (costs.withColumn("split_by", F.lit(name)) for name, costs in split.items())
    costs = keep(per_vendor.unionByName(per_type, allowMissingColumns=True), "customer_costs")
    return Subtotals(
        keep(account_billing(origin_billing, client_rates), "account_billing"),
        costs.where(F.col("split_by") == F.lit("vendor")),
        origin_billing,
        costs.where(F.col("split_by") == F.lit("number_type")),
    )


def _customer_costs(costs: DataFrame) -> DataFrame:
    return costs.groupBy("customer").agg(F.sum("s_cost").alias("s_cost"), F.sum("n_cost").alias("n_cost"))


def paired_totals(b_side: DataFrame, c_side: DataFrame, dims: list[str]) -> DataFrame:
    """Sums over all (B row, C row) pairs of a customer, grouped by ``dims``,
    without building the pairs: billing = sum(S_B * n_C), cost = sum(S_C * n_B)."""
    pairs = b_side.join(c_side, "customer")
    return pairs.groupBy(*dims).agg(
        F.sum(F.col("s_billing") * F.col("n_cost")).alias("billing"),
        F.sum(F.col("s_cost") * F.col("n_billing")).alias("cost"),
    )


def _report(totals: DataFrame, dims: list[str], zero_guard: bool) -> DataFrame:
    margin = rating.margin_pct_zero_guarded if zero_guard else rating.margin_pct
    return totals.select(
        *dims,
        rating.money(F.col("billing")).alias("total_billing"),
        rating.money(F.col("cost")).alias("total_cost"),
        margin(F.col("billing"), F.col("cost")).alias("gross_margin_percentage"),
    )


def _raise_on_zero_billing(report: DataFrame) -> DataFrame:
    """Fail the job, as the unguarded legacy division does, when a group's
    billing is exactly 0."""
    passes = F.when(
        F.col("total_billing") == F.lit(0), F.raise_error(F.lit("division by zero: billing is 0"))
    ).otherwise(F.lit(True))
    return report.where(passes)


def margin_by_country(
    staged: DataFrame,
    client_rates: DataFrame,
    carrier_rates: DataFrame,
    on_zero: str = "null",
    shared: Subtotals | None = None,
) -> DataFrame:
    """Margin by the client card's country, with the customer-level overcount.

    ``on_zero``: 'null' gives a NULL margin for zero billing, 'zero' gives 0,
    'error' fails the job like the unguarded legacy report.
    """
    shared = shared or subtotals(staged, client_rates, carrier_rates)
    b = _billing_side(shared.billing, ["country"])
    c = _customer_costs(shared.costs)
    out = _report(paired_totals(b, c, ["country"]), ["country"], on_zero == "zero")
    return _raise_on_zero_billing(out) if on_zero == "error" else out


def margin_by_vendor(
    staged: DataFrame,
    client_rates: DataFrame,
    carrier_rates: DataFrame,
    on_zero: str = "null",
    shared: Subtotals | None = None,
) -> DataFrame:
    """Margin by the vendor of the *billing* account's carrier rows, so a
    vendor is charged with the customer's calls on other vendors."""
    shared = shared or subtotals(staged, client_rates, carrier_rates)
    b_rows = shared.billing.join(carrier_rates.select("account_id", "vendor"), "account_id")
    b = _billing_side(b_rows, ["vendor"])
    c = _customer_costs(shared.costs)
    out = _report(paired_totals(b, c, ["vendor"]), ["vendor"], on_zero == "zero")
    return _raise_on_zero_billing(out) if on_zero == "error" else out


def margin_by_number_type(
    staged: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame, shared: Subtotals | None = None
) -> DataFrame:
    """Margin by the cost row's number type; B is split by raw origin."""
    shared = shared or subtotals(staged, client_rates, carrier_rates)
    b = _billing_side(shared.origin_billing, [])
    return _report(paired_totals(b, shared.type_costs, ["number_type"]), ["number_type"], zero_guard=True)


def margin_by_country_vendor_client(
    staged: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame, shared: Subtotals | None = None
) -> DataFrame:
    """Margin by the billing account's client country, carrier vendor and
    customer, each card joined again on the billing row's account."""
    shared = shared or subtotals(staged, client_rates, carrier_rates)
    b_rows = (
        shared.billing.drop("country")
        .join(client_rates.select("account_id", "country"), "account_id")
        .join(carrier_rates.select("account_id", "vendor"), "account_id")
    )
    dims = ["country", "vendor"]
    b = _billing_side(b_rows, dims)
    c = _customer_costs(shared.costs)
    totals = paired_totals(b, c, [*dims, "customer"])
    return _report(totals, [*dims, "customer"], zero_guard=True)


# ------------------------------------------------------------------- audits


def customer_fanout_audit(
    staged: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame
) -> DataFrame:
    """Per customer, how much the pairing multiplies billing and cost."""
    b = _billing_side(account_billing(staged, client_rates), [])
    c = _cost_side(vendor_cost_groups(staged, carrier_rates), [])
    both = b.join(c, "customer", "full_outer")
    nb = F.coalesce(F.col("n_billing"), F.lit(0)).cast("long")
    nc = F.coalesce(F.col("n_cost"), F.lit(0)).cast("long")
    one_sided = (nb == 0) | (nc == 0)
    return both.select(
        "customer",
        nb.alias("billing_rows"),
        nc.alias("cost_rows"),
        (nb * nc).alias("pairs"),
        F.col("s_billing").cast(rating.MONEY).alias("true_billing"),
        F.when(one_sided, F.lit(0)).otherwise(F.col("s_billing") * nc).cast(rating.MONEY).alias(
            "reported_billing"
        ),
        F.col("s_cost").cast(rating.MONEY).alias("true_cost"),
        F.when(one_sided, F.lit(0)).otherwise(F.col("s_cost") * nb).cast(rating.MONEY).alias(
            "reported_cost"
        ),
    )


def rounding_leakage(staged: DataFrame, carrier_rates: DataFrame) -> DataFrame:
    """Per vendor, cost gained or lost by rounding each cost group first."""
    groups = vendor_cost_groups(staged, carrier_rates, with_exact=True)
    vanished = (
        F.col("exact_cost").isNotNull()
        & (F.col("exact_cost") > F.lit(Decimal("-0.005")))
        & (F.col("exact_cost") < F.lit(Decimal("0.005")))
        & (F.col("vendor_cost") == F.lit(0))
    )
    sums = groups.groupBy("vendor").agg(
        F.sum("vendor_cost").alias("rounded"),
        F.sum("exact_cost").alias("exact"),
        F.count(F.when(vanished, F.lit(1))).alias("vanished_groups"),
    )
    return sums.select(
        "vendor",
        rating.exact(F.col("rounded")).alias("rounded_cost"),
        rating.exact(F.col("exact")).alias("exact_cost"),
        rating.exact(F.col("rounded") - F.col("exact")).alias("leakage"),
        F.col("vanished_groups").cast("long"),
    )


def report_reconciliation(
    groups: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame
) -> DataFrame:
    """Per customer: legacy billing report, legacy fan-out billing and the
    once-per-call ledger billing side by side, with the report-ledger gap.

    ``groups`` are the ``call_groups`` of the staged calls."""
    report = billing_by_client(groups, client_rates).withColumnRenamed("total_billing", "report_billing")
    fanout = customer_fanout_audit(groups, client_rates, carrier_rates).select(
        "customer", rating.money(F.col("reported_billing")).alias("fanout_billing")
    )
    ok = ok_calls(priced_calls(groups, client_rates, carrier_rates, vendor_rules))
    revenue = F.sum(rating.exact(F.col("calls") * F.col("revenue")))
    booked = ok.groupBy("customer").agg(rating.money(revenue).alias("ledger_billing"))
    keys = report.select("customer").unionByName(booked.select("customer")).distinct()
    joined = keys.join(report, "customer", "left").join(fanout, "customer", "left").join(
        booked, "customer", "left"
    )
    return joined.select(
        "customer",
        "report_billing",
        "fanout_billing",
        "ledger_billing",
        (F.col("report_billing") - F.col("ledger_billing")).cast(rating.MONEY).alias("gap"),
    )
