"""Approximate and learned analyses: sketches, sampling, forecasting,
anomaly flags and billing entities.

Each one is a single distributed pass (or a few) with bounded state per task:
quantile and distinct-count sketches are Spark's mergeable aggregates, the
frequent-account summary is a per-partition Misra-Gries, the sample is a
Bernoulli filter, and the forecast and anomaly models are aggregates over the
traffic itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.functions.names import fold_name
from tollbook.functions.timeparts import utc_date, utc_month
from tollbook.operators.broadcast import single_row_join
from tollbook.operators.components import min_label_components
from tollbook.plans.ledger import ok_calls
from tollbook.plans.traffic import duration_bucket, origin_class
from tollbook.sources.tables import DEFAULT_MONTHS, MonthFile


def approx_duration_percentiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 call duration per vendor (ok calls).

    ``percentile_approx`` returns an input value whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    pct = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    sums = ok_calls(ledger).groupBy("vendor").agg(F.count(F.lit(1)).alias("calls"), pct.alias("p"))
    return sums.select(
        "vendor",
        F.col("calls").cast("long"),
        F.col("p")[0].cast("long").alias("p50"),
        F.col("p")[1].cast("long").alias("p90"),
        F.col("p")[2].cast("long").alias("p99"),
    )


def approx_distinct_by_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Calls (exact) and approximate distinct accounts and customers per UTC
    call day (HyperLogLog++ with relative standard deviation ``rsd``)."""
    sums = staged.groupBy(utc_date(F.col("call_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("account_id", rsd).alias("accounts"),
        F.approx_count_distinct("customer", rsd).alias("customers"),
    )
    return sums.select(
        "day",
        F.col("calls").cast("long"),
        F.col("accounts").cast("double").alias("accounts_estimate"),
        F.col("customers").cast("double").alias("customers_estimate"),
    )


def heavy_hitter_accounts(staged: DataFrame, min_share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Accounts carrying at least ``min_share`` of all staged calls, in one
    bounded-memory pass; counts are within ``slack`` x N.

    Spark's frequent-item sketch tracks ten accounts for each that the slack
    allows for, which keeps its error well below half the slack."""
    most = int(1 / (min_share - slack)) + 1
    tracked = int(10 / slack)
    found = staged.where(F.col("account_id").isNotNull()).agg(
        F.expr(f"approx_top_k(account_id, {most}, {tracked})").alias("top"), F.count("account_id").alias("n")
    )
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") >= F.lit(min_share - slack / 2) * F.col("n"))
        .select(
            F.col("item").alias("account_id"),
            F.col("count").cast("double").alias("calls_estimate"),
            (F.col("count") / F.col("n")).cast("double").alias("share_estimate"),
        )
    )


def sampled_margin_estimate(
    staged: DataFrame, price: Callable[[DataFrame], DataFrame], fraction: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Billing, cost and margin per client country estimated from a Bernoulli
    sample of ok calls (each kept independently with ``fraction``).

    ``price`` turns staged calls into ledger rows; only the sample is priced."""
    sample = staged.sample(withReplacement=False, fraction=fraction, seed=seed)
    sums = ok_calls(price(sample)).groupBy("country").agg(
        F.count(F.lit(1)).alias("sampled_calls"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
    )
    billing = F.col("revenue").cast("double") / F.lit(fraction)
    cost = F.col("cost").cast("double") / F.lit(fraction)
    return sums.select(
        "country",
        F.col("sampled_calls").cast("long"),
        billing.alias("est_billing"),
        cost.alias("est_cost"),
        F.when(billing != F.lit(0.0), (billing - cost) / billing * F.lit(100.0)).alias("est_margin"),
    )


def client_revenue_forecast(ledger: DataFrame, months: tuple[MonthFile, ...] = DEFAULT_MONTHS) -> DataFrame:
    """Next month's billing per customer from a least-squares trend over its
    monthly billed history (UTC call months, months without calls count 0).

    Only months that have a file of their own count: of earlier months the files
    hold a few late calls, which say nothing about a month's billing.

    The trend is fitted with sums only (sum x, sum y, sum xy, sum x^2 over
    the observed range of months), so it is one aggregation per customer. The
    forecast is floored at 0; a single month of history forecasts that month.
    """
    whole_months = [m.month_start.strftime("%Y-%m") for m in months]
    ok = (
        ok_calls(ledger)
        .withColumn("call_month", utc_month(F.col("call_start")))
        .where(F.col("call_month").isin(whole_months))
    )
    monthly = ok.groupBy("customer", "call_month").agg(F.sum("revenue").alias("revenue"))
    month_index = (
        F.substring("call_month", 1, 4).cast("int") * F.lit(12) + F.substring("call_month", 6, 2).cast("int")
    )
    monthly = monthly.withColumn("x", month_index)
    # Reading the same columns as the sums below lets Spark add up the calls once for both.
    billed = F.when(F.col("revenue").isNotNull() & F.col("customer").isNotNull(), F.col("x"))
    span = monthly.agg(F.min(billed).alias("x0"), F.max(billed).alias("x1"))
    monthly = single_row_join(monthly, span)
    per_customer = monthly.groupBy("customer", "x0", "x1").agg(
        F.sum("revenue").alias("sy"),
        F.sum(F.col("revenue") * (F.col("x") - F.col("x0"))).alias("sxy"),
        F.max_by("revenue", "x").alias("last_revenue"),
        F.max("x").alias("last_x"),
    )
    n = (F.col("x1") - F.col("x0") + F.lit(1)).cast("double")
    sx = n * (n - F.lit(1.0)) / F.lit(2.0)
    sxx = (n - F.lit(1.0)) * n * (F.lit(2.0) * n - F.lit(1.0)) / F.lit(6.0)
    sy = F.col("sy").cast("double")
    sxy = F.col("sxy").cast("double")
    denom = n * sxx - sx * sx
    slope = F.when(denom != F.lit(0.0), (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    intercept = (sy - slope * sx) / n
    forecast = F.greatest(intercept + slope * n, F.lit(0.0))
    last = F.when(F.col("last_x") == F.col("x1"), F.col("last_revenue")).otherwise(F.lit(0))
    return per_customer.select(
        "customer",
        n.cast("int").alias("months"),
        rating.money(F.col("sy") / n).alias("avg_monthly_billing"),
        rating.money(last).alias("last_month_billing"),
        F.round(slope, 2).alias("trend_per_month"),
        rating.money(forecast.cast("decimal(38,6)")).alias("forecast_billing"),
    )


def call_cost_anomalies(
    ledger: DataFrame, threshold: float = 3.5, least_peers: int = 5, accuracy: int = 1000
) -> DataFrame:
    """Accounts whose carrier cost per minute of call time is abnormal for their
    vendor, carrier country and call-length class.

    An account is compared with the accounts of the same vendor, carrier country,
    origin class and duration bucket; where these are fewer than ``least_peers``,
    with all of the vendor's accounts of that origin and bucket. It is flagged if
    its robust z-score ``0.6745 (x - median) / MAD`` exceeds ``threshold``, with the
    cost above the peer median. The deviation counts as one percent of the median
    at least, so accounts also stand out among peers that all pay the same. A NULL
    country is a country of its own.
    """
    per_account = (
        ok_calls(ledger)
        .where(F.col("duration_seconds") > F.lit(0))
        .groupBy(
            "account_id",
            "vendor",
            "carrier_country",
            origin_class(F.col("called_from")).alias("origin"),
            duration_bucket(F.col("duration_seconds")).alias("bucket"),
        )
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum("cost").alias("cost"),
            F.sum("duration_seconds").alias("seconds"),
        )
        .withColumn("unit_cost", F.col("cost").cast("double") * F.lit(60.0) / F.col("seconds").cast("double"))
        .withColumn("near", F.struct("vendor", "carrier_country", "origin", "bucket"))
        .withColumn("wide", F.struct("vendor", "origin", "bucket"))
        # Read six times below; adding up the calls again each time would cost more.
        .checkpoint()
    )

    def with_peers(rows: DataFrame, peers: str) -> DataFrame:
        medians = rows.groupBy(peers).agg(
            F.percentile_approx("unit_cost", 0.5, accuracy).alias(f"{peers}_median"),
            F.count(F.lit(1)).alias(f"{peers}_accounts"),
        )
        scored = rows.join(medians, peers)
        away = F.abs(F.col("unit_cost") - F.col(f"{peers}_median"))
        spread = scored.groupBy(peers).agg(F.percentile_approx(away, 0.5, accuracy).alias(f"{peers}_mad"))
        return scored.join(spread, peers)

    scored = with_peers(with_peers(per_account, "near"), "wide")
    enough = F.col("near_accounts") >= F.lit(least_peers)
    for name in ("median", "accounts", "mad"):
        scored = scored.withColumn(name, F.when(enough, F.col(f"near_{name}")).otherwise(F.col(f"wide_{name}")))
    above = F.col("unit_cost") - F.col("median")
    deviation = F.greatest(F.col("mad"), F.abs(F.col("median")) * F.lit(0.01), F.lit(1e-9))
    flagged = scored.withColumn("robust_z", F.lit(0.6745) * above / deviation).where(
        F.abs(F.col("robust_z")) > F.lit(threshold)
    )
    return flagged.select(
        "account_id",
        "vendor",
        "carrier_country",
        "origin",
        "bucket",
        F.col("calls").cast("long"),
        F.round("unit_cost", 6).alias("cost_per_minute"),
        F.round("median", 6).alias("peer_median"),
        F.round("robust_z", 2).alias("robust_z"),
        F.col("accounts").cast("long").alias("peer_accounts"),
        rating.money((above * F.col("seconds") / F.lit(60.0)).cast("decimal(38,6)")).alias("excess_cost"),
    )


def billing_entity_components(staged: DataFrame) -> DataFrame:
    """Accounts and folded customer names linked by shared calls, grouped
    into connected billing entities (smallest account id names the entity)."""
    pairs = (
        staged.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "customer")
        .agg(F.count(F.lit(1)).alias("calls"))
        .select("account_id", fold_name(F.col("customer")).alias("name"))
    )
    labels = min_label_components(pairs, "account_id", "name")
    edges = pairs.distinct().join(labels, "account_id")
    sizes = edges.groupBy("label").agg(
        F.countDistinct("account_id").alias("entity_accounts"),
        F.countDistinct("name").alias("entity_names"),
    )
    return labels.join(sizes, "label").select(
        "account_id",
        F.col("label").alias("entity_id"),
        F.col("entity_accounts").cast("long"),
        F.col("entity_names").cast("long"),
    )

