"""What carriers carried, what they invoiced, and how many channels they needed.

A carrier bills every call it carried, also those without a customer or a
client rate. A *carried call* therefore needs no more than one carrier card row,
a vendor with a rule and a duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.functions.timeparts import MICROS_PER_DAY, utc_date, utc_month
from tollbook.operators import cards
from tollbook.operators.broadcast import join_every_row
from tollbook.operators.running import running_sums
from tollbook.plans.ledger import priced_calls
from tollbook.plans.vendors import RULE, rule_variants


def carried_calls(
    raw_calls: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame
) -> DataFrame:
    """Every carried call with ``carried_cost``, and ``ledger_cost`` where the call ledger bills it."""
    priced = priced_calls(raw_calls, client_rates, carrier_rates, vendor_rules)
    billed = F.col("customer").isNotNull() & (F.col("status") == F.lit(cards.STATUS_OK))
    return priced.where("carrier_rows = 1 AND rule_vendor IS NOT NULL AND duration_seconds IS NOT NULL").select(
        "*",
        rating.exact(F.col("billed_seconds") * F.col("carrier_rate")).alias("carried_cost"),
        F.when(billed, F.col("cost")).alias("ledger_cost"),
    )


def carrier_invoice_check(carried: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per vendor and call month, what was invoiced against what was carried.

    Both sides are added up as rows of one table, which keeps months that only one
    side knows and treats a NULL vendor or month as a value of its own.
    """
    months = carried.groupBy("vendor", utc_month(F.col("call_start")).alias("call_month")).agg(
        F.sum("billed_seconds").alias("carried_seconds"),
        F.sum("carried_cost").alias("carried_cost"),
        F.sum("ledger_cost").alias("ledger_cost"),
    )
    return compare_invoices(months, invoices)


def compare_invoices(months: DataFrame, invoices: DataFrame) -> DataFrame:
    """The comparison from sums per vendor and month: ``carried_seconds``, ``carried_cost``, ``ledger_cost``."""
    invoiced = invoices.select("vendor", "call_month", F.lit(1).alias("invoices"), "invoiced_seconds", "invoiced_amount")
    sides = months.unionByName(invoiced, allowMissingColumns=True)

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0))

    sums = sides.groupBy("vendor", "call_month").agg(
        *[total(c).cast("long").alias(c) for c in ("invoices", "invoiced_seconds", "carried_seconds")],
        *[rating.money(total(c)).alias(c) for c in ("invoiced_amount", "ledger_cost", "carried_cost")],
    )
    return sums.select(
        "vendor",
        "call_month",
        "invoices",
        "invoiced_seconds",
        "carried_seconds",
        (F.col("invoiced_seconds") - F.col("carried_seconds")).alias("overbilled_seconds"),
        "invoiced_amount",
        "ledger_cost",
        "carried_cost",
        (F.col("invoiced_amount") - F.col("carried_cost")).cast(rating.MONEY).alias("overbilled_amount"),
    )


def carrier_dispute_file(carried: DataFrame, invoices: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """Why each over-billed month of a known vendor was over-billed, in amounts that add up.

    ``repeated_amount`` is what was invoiced twice. ``rule_amount`` is what a coarser
    rounding rule would add: of the rules that bill no less than the agreed one, the
    one that comes closest to the invoiced seconds. ``other_amount`` is the rest.
    """
    month = ["vendor", "call_month"]
    distinct = invoices.groupBy(*month, "invoiced_seconds", "invoiced_amount").agg(F.count(F.lit(1)).alias("copies"))
    unmetered = F.col("invoiced_seconds").isNull() & F.coalesce(F.col("invoiced_amount") >= 0, F.lit(True))
    sent = distinct.groupBy(F.col("vendor").alias("sender"), F.col("call_month").alias("sent_month")).agg(
        rating.money(F.coalesce(F.sum((F.col("copies") - F.lit(1)) * F.col("invoiced_amount")), F.lit(0))).alias("repeated_amount"),
        F.coalesce(F.sum("invoiced_seconds"), F.lit(0)).alias("sent_seconds"),
        F.max(unmetered).alias("unmetered"),
    )
    variants = rule_variants(vendor_rules)
    other = [F.col(f"other_{c}") for c in RULE]
    counted = carried.groupBy(
        "vendor", utc_month(F.col("call_start")).alias("call_month"), "duration_seconds", "carrier_rate"
    ).agg(F.count(F.lit(1)).alias("calls"))
    billed = F.col("calls") * rating.billed_seconds(F.col("duration_seconds"), *other)
    under_rules = (
        join_every_row(counted, variants)
        .groupBy(*month, F.struct(*other).alias("rule"))
        .agg(F.sum(billed).alias("seconds"), F.sum(rating.exact(billed * F.col("carrier_rate"))).alias("cost"))
    )
    # A month without carried calls costs nothing under any rule.
    same_month = [F.col("vendor") == F.col("sender"), F.col("call_month").eqNullSafe(F.col("sent_month"))]
    over = carrier_invoice_check(carried, invoices).where("overbilled_amount > 0").join(sent, same_month)
    agreed = vendor_rules.select("vendor", F.struct(*[F.col(c).alias(f"other_{c}") for c in RULE]).alias("agreed"))
    candidates = join_every_row(over.join(agreed, "vendor"), variants.select(F.struct(*other).alias("rule"))).alias("c")
    sums = under_rules.alias("u")
    same = [F.col(f"c.{k}") == F.col(f"u.{k}") for k in month]
    same += [F.col(f"c.rule.other_{k}").eqNullSafe(F.col(f"u.rule.other_{k}")) for k in RULE]
    tried = candidates.join(sums, same, "left").select(
        "c.*", F.coalesce("seconds", F.lit(0)).alias("seconds"), rating.money(F.coalesce("cost", F.lit(0))).alias("cost")
    )
    is_agreed = F.col("rule").eqNullSafe(F.col("agreed"))
    rank = F.struct(F.abs(F.col("seconds") - F.col("sent_seconds")).alias("off"), (~is_agreed).alias("other"), "rule", "cost")
    allowed = is_agreed | (~F.col("unmetered") & (F.col("seconds") >= F.col("carried_seconds")))
    amounts = ["overbilled_amount", "repeated_amount", "carried_cost"]
    best = tried.where(allowed).groupBy(*month, *amounts).agg(F.min(rank).alias("best"))
    rule_amount = (F.col("best.cost") - F.col("carried_cost")).cast(rating.MONEY)
    return best.select(
        *month,
        "overbilled_amount",
        "repeated_amount",
        *[F.col(f"best.rule.other_{c}").alias(c) for c in RULE],
        rule_amount.alias("rule_amount"),
        (F.col("overbilled_amount") - F.col("repeated_amount") - rule_amount).cast(rating.MONEY).alias("other_amount"),
    )


def vendor_peak_channels(carried: DataFrame) -> DataFrame:
    """Per vendor and UTC day, the most calls in progress at once and when that was first reached.

    Every call adds one channel when it starts and frees it when it ends. The
    changes are added up over time, minute by minute, so that no group of rows is
    longer than one minute of a vendor. At the same instant channels are freed first,
    so the last call to start there sees all that are in progress.
    """
    start = F.unix_micros("call_start")
    calls = carried.where("duration_seconds > 0").select(
        "vendor", start.alias("start"), (start + F.col("duration_seconds") * F.lit(1_000_000)).alias("end")
    )
    change = F.explode(
        F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("channels")),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("channels")),
        )
    )
    changes = calls.select("vendor", change.alias("c")).select(
        "vendor", "c.at", "c.channels", F.floor(F.col("c.at") / F.lit(60_000_000)).alias("minute")
    )
    busy = running_sums(changes, ["vendor"], "minute", ["at", "channels"], {"in_progress": "channels"}).where("channels > 0")
    day = F.floor(F.col("at") / F.lit(MICROS_PER_DAY))
    first_peak = F.max(F.struct(F.col("in_progress"), (-F.col("at")).alias("earliest")))
    days = busy.groupBy("vendor", day.alias("d")).agg(F.count(F.lit(1)).alias("calls"), first_peak.alias("peak"))
    return days.select(
        "vendor",
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
        "calls",
        F.col("peak.in_progress").alias("peak_calls"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_start"),
    )
