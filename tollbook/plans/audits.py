"""Data-quality audits of the call files, the rate cards and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.functions.names import fold_name
from tollbook.functions.timeparts import MICROS_PER_DAY, utc_date
from tollbook.operators.broadcast import bounded_broadcast
from tollbook.plans.ledger import ok_calls
from tollbook.sources.tables import MonthFile, month_start_column

# Origins the switch is expected to send, spelled exactly.
KNOWN_ORIGINS = ("Mobile", "Landline", "Payphone")


def call_problems(calls: DataFrame, months: tuple[MonthFile, ...]) -> F.Column:
    """The list of validation failures of a raw call row, in a fixed order."""
    customer = F.col("customer")
    start = month_start_column(F.col("period"), months)
    checks = [
        ("null_customer", customer.isNull()),
        ("blank_customer", customer.rlike(r"(?U)^\s*$")),
        ("null_account", F.col("account_id").isNull()),
        ("null_duration", F.col("duration_seconds").isNull()),
        ("negative_duration", F.col("duration_seconds") < F.lit(0)),
        ("null_origin", F.col("called_from").isNull()),
        (
            "unknown_origin",
            F.col("called_from").isNotNull() & ~F.col("called_from").isin(*KNOWN_ORIGINS),
        ),
        ("late", utc_date(F.col("call_start")) < start),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def validate_calls(calls: DataFrame, months: tuple[MonthFile, ...]) -> DataFrame:
    """Every raw call with its ``reasons`` (empty for clean rows)."""
    return calls.withColumn("reasons", call_problems(calls, months))


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") > 0)


def clean(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") == 0).drop("reasons")


def rate_card_audit(
    calls: DataFrame, client_rates: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame
) -> DataFrame:
    """Per account in either card or any call file: card row counts,
    conflicting rows, zero or NULL prices, vendors without a rule, calls."""
    client = client_rates.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("client_rows"),
        F.countDistinct(F.struct("country", "mobile_rate", "landline_rate")).alias("client_variants"),
        F.max(
            (F.col("mobile_rate") == F.lit(0)) & (F.col("landline_rate") == F.lit(0))
        ).alias("zero_price"),
        F.max(F.col("mobile_rate").isNull() | F.col("landline_rate").isNull()).alias("client_null"),
    )
    rules = bounded_broadcast(vendor_rules.select(F.col("vendor").alias("rule_vendor")).distinct())
    carrier_rows = carrier_rates.join(rules, carrier_rates["vendor"] == rules["rule_vendor"], "left")
    carrier = carrier_rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("carrier_rows"),
        F.countDistinct(
            F.struct("vendor", "country", "number_type", "mobile_rate", "landline_rate")
        ).alias("carrier_variants"),
        F.max(F.col("mobile_rate").isNull() | F.col("landline_rate").isNull()).alias("carrier_null"),
        F.max(F.col("rule_vendor").isNull()).alias("unruled_vendor"),
    )
    traffic = (
        calls.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    joined = (
        client.where(F.col("account_id").isNotNull())
        .join(carrier.where(F.col("account_id").isNotNull()), "account_id", "full_outer")
        .join(traffic, "account_id", "full_outer")
    )
    false = F.lit(False)
    return joined.select(
        "account_id",
        F.coalesce(F.col("client_rows"), F.lit(0)).cast("long").alias("client_rows"),
        F.coalesce(F.col("carrier_rows"), F.lit(0)).cast("long").alias("carrier_rows"),
        F.coalesce(F.col("client_variants") > 1, false).alias("client_conflict"),
        F.coalesce(F.col("carrier_variants") > 1, false).alias("carrier_conflict"),
        F.coalesce(F.col("zero_price"), false).alias("zero_price"),
        (F.coalesce(F.col("client_null"), false) | F.coalesce(F.col("carrier_null"), false)).alias(
            "null_price"
        ),
        F.coalesce(F.col("unruled_vendor"), false).alias("unruled_vendor"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
    )


def unrated_traffic(ledger: DataFrame) -> DataFrame:
    """Calls, seconds and accounts per (period, ledger status)."""
    return ledger.groupBy("period", "status").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long").alias("seconds"),
        F.countDistinct("account_id").alias("accounts"),
    )


def unknown_vendor_traffic(staged: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """Traffic on carrier rows whose vendor has no rating rule (or is NULL)."""
    rules = bounded_broadcast(vendor_rules.select("vendor").distinct())
    unruled = carrier_rates.join(rules, "vendor", "left_anti").select("account_id", "vendor")
    joined = staged.join(unruled, "account_id")
    return joined.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long").alias("seconds"),
        F.countDistinct("account_id").alias("accounts"),
        F.countDistinct("customer").alias("customers"),
    )


def _folded_name_counts(staged: DataFrame, by: list[str]) -> DataFrame:
    """Calls per raw name (and ``by``), then the folded key of each distinct
    raw name: the UDF runs once per distinct name, not per call."""
    counts = staged.groupBy(*by, "customer").agg(F.count(F.lit(1)).alias("calls"))
    return counts.withColumn("folded", fold_name(F.col("customer")))


def customer_name_variants(staged: DataFrame) -> DataFrame:
    """Folded names that more than one raw spelling maps to."""
    names = _folded_name_counts(staged, [])
    grouped = names.groupBy("folded").agg(
        F.array_sort(F.collect_list("customer")).alias("variants"),
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("calls").alias("calls"),
    )
    return grouped.where(F.col("variant_count") >= 2).select(
        "folded", "variants", F.col("variant_count").cast("int"), F.col("calls").cast("long")
    )


def account_customer_conflicts(staged: DataFrame) -> DataFrame:
    """Accounts billed under two or more folded customer names."""
    names = _folded_name_counts(staged.where(F.col("account_id").isNotNull()), ["account_id"])
    per_name = names.groupBy("account_id", "folded").agg(F.sum("calls").alias("calls"))
    grouped = per_name.groupBy("account_id").agg(
        F.array_sort(F.collect_list("folded")).alias("names"),
        F.count(F.lit(1)).alias("n_names"),
        F.min(F.struct((-F.col("calls")).alias("neg"), F.col("folded").alias("name"))).alias("main"),
        F.sum("calls").alias("all_calls"),
    )
    return grouped.where(F.col("n_names") >= 2).select(
        "account_id",
        "names",
        F.col("main.name").alias("main_name"),
        (-F.col("main.neg") / F.col("all_calls")).cast("double").alias("main_share"),
    )


def duplicate_call_rows(calls: DataFrame) -> DataFrame:
    """Sets of identical raw rows per file period, by set size."""
    cols = ["customer", "account_id", "duration_seconds", "called_from", "call_start"]
    sets = calls.groupBy("period", *cols).agg(F.count(F.lit(1)).alias("copies"))
    repeated = sets.where(F.col("copies") >= 2)
    return repeated.groupBy("period", "copies").agg(F.count(F.lit(1)).alias("sets")).select(
        "period",
        F.col("copies").cast("long"),
        F.col("sets").cast("long"),
        (F.col("sets") * (F.col("copies") - 1)).cast("long").alias("extra_rows"),
    )


def origin_value_audit(staged: DataFrame) -> DataFrame:
    """Every raw origin value, its volume and the client rate it receives."""
    grouped = staged.groupBy("called_from").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration_seconds").alias("seconds")
    )
    return grouped.select(
        "called_from",
        F.col("calls").cast("long"),
        F.col("seconds").cast("long"),
        F.when(rating.is_mobile(F.col("called_from")), F.lit("mobile")).otherwise(F.lit("landline")).alias(
            "rate_used"
        ),
        F.coalesce(F.lower(F.trim(F.col("called_from"))) == F.lit("mobile"), F.lit(False)).alias(
            "looks_mobile"
        ),
    )


def _account_sums(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("account_id").agg(
        F.min("customer").alias("customer"),
        F.max("vendor").alias("vendor"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum("client_minutes").alias("minutes"),
        F.sum("calls").alias("calls"),
    )


def loss_making_accounts(traffic: DataFrame) -> DataFrame:
    """Accounts whose billable calls cost more than they bill."""
    sums = _account_sums(traffic)
    return sums.where(F.col("cost") > F.col("revenue")).select(
        "account_id",
        "customer",
        "vendor",
        rating.money(F.col("revenue")).alias("total_billing"),
        rating.money(F.col("cost")).alias("total_cost"),
        rating.money(F.col("cost") - F.col("revenue")).alias("loss"),
        F.col("calls").cast("long"),
    )


def zero_price_accounts(traffic: DataFrame) -> DataFrame:
    """Accounts that bill nothing while their calls still cost money."""
    sums = _account_sums(traffic)
    return sums.where((F.col("revenue") == F.lit(0)) & (F.col("cost") != F.lit(0))).select(
        "account_id",
        "customer",
        F.col("calls").cast("long"),
        F.col("minutes").cast("long").alias("billable_minutes"),
        rating.money(F.col("cost")).alias("total_cost"),
    )


def late_calls(calls: DataFrame, months: tuple[MonthFile, ...]) -> DataFrame:
    """Late calls per file period and whole days (rounded up) before the
    month started."""
    start = month_start_column(F.col("period"), months)
    day_micros = F.lit(MICROS_PER_DAY)
    lateness = F.unix_date(start).cast("long") * day_micros - F.unix_micros(F.col("call_start"))
    days = (rating.round_up_to(lateness, day_micros) / day_micros).cast("int")
    late = calls.where(lateness > F.lit(0)).select("period", days.alias("days_late"), "duration_seconds")
    return late.groupBy("period", "days_late").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration_seconds").cast("long").alias("seconds")
    )
