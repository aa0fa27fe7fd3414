"""Traffic and billing profiles over billable (ok) ledger calls.

Shares within a group (a country, a customer, a vendor) are taken with a
window over the *aggregated* rows, which holds a handful of rows per group;
shares of a grand total join a one-row global aggregate. No window ever runs
over calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions import rating
from tollbook.functions.timeparts import utc_date, utc_hour, utc_month
from tollbook.operators.broadcast import single_row_join
from tollbook.plans.ledger import ok_calls
from tollbook.plans.margins import with_margin


def _sums(df: DataFrame, dims: list) -> DataFrame:
    return df.groupBy(*dims).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.count(F.lit(1)).alias("calls"),
    )


def margin_by_period(ledger: DataFrame) -> DataFrame:
    """Margin per billing file month."""
    return with_margin(_sums(ok_calls(ledger), ["period"]), ["period"])


def client_monthly_billing(ledger: DataFrame) -> DataFrame:
    """Margin per customer and billing file month (invoice basis)."""
    dims = ["customer", "period"]
    return with_margin(_sums(ok_calls(ledger), dims), dims)


def client_month_over_month(ledger: DataFrame, periods: list[str]) -> DataFrame:
    """Billing per customer in each file month and the month-to-month change.

    ``periods`` are the file months in calendar order; the output has one
    billing column per period and one change column per consecutive pair.
    """
    sums = ok_calls(ledger).groupBy("customer").agg(
        *[
            F.sum(F.when(F.col("period") == F.lit(p), F.col("revenue"))).alias(f"r_{p}")
            for p in periods
        ]
    )
    billing = {p: F.coalesce(rating.money(F.col(f"r_{p}")), F.lit(0).cast(rating.MONEY)) for p in periods}
    cols = [billing[p].alias(f"{p.lower()}_billing") for p in periods]
    changes = []
    for prev, cur in zip(periods, periods[1:]):
        changes.append((billing[cur] - billing[prev]).cast(rating.MONEY).alias(f"{cur.lower()}_change"))
    last, before = periods[-1], periods[-2]
    growth = rating.ratio_pct(billing[last] - billing[before], billing[before])
    return sums.select("customer", *cols, *changes, growth.alias(f"{last.lower()}_growth_pct"))


def billing_by_call_month(ledger: DataFrame) -> DataFrame:
    """Billing restated by the UTC month each call started in."""
    ok = ok_calls(ledger).withColumn("call_month", utc_month(F.col("call_start")))
    sums = _sums(ok, ["call_month", "period"])
    return sums.select(
        "call_month",
        "period",
        F.col("calls").cast("long"),
        rating.money(F.col("revenue")).alias("total_billing"),
        rating.money(F.col("cost")).alias("total_cost"),
    )


def billed_time_uplift_by_vendor(ledger: DataFrame) -> DataFrame:
    """How far billed carrier time and client minutes exceed call time."""
    sums = ok_calls(ledger).groupBy("vendor").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_seconds").alias("actual"),
        F.sum("billed_seconds").alias("billed"),
        (F.sum("client_minutes") * F.lit(60)).alias("client"),
    )
    actual = F.col("actual").cast("double")
    nonzero = F.col("actual") != F.lit(0)
    return sums.select(
        "vendor",
        F.col("calls").cast("long"),
        F.col("actual").cast("long").alias("actual_seconds"),
        F.col("billed").cast("long").alias("billed_seconds"),
        F.col("client").cast("long").alias("client_seconds"),
        F.when(nonzero, F.col("billed") / actual - F.lit(1.0)).alias("carrier_uplift"),
        F.when(nonzero, F.col("client") / actual - F.lit(1.0)).alias("client_uplift"),
    )


# Duration buckets, inclusive bounds in seconds, after the null, negative and
# zero classes.
DURATION_BUCKETS = ((1, 6), (7, 30), (31, 60), (61, 300), (301, 1800), (1801, 3600))


def duration_bucket(d: F.Column) -> F.Column:
    expr = (
        F.when(d.isNull(), F.lit("null"))
        .when(d < F.lit(0), F.lit("negative"))
        .when(d == F.lit(0), F.lit("zero"))
    )
    for lo, hi in DURATION_BUCKETS:
        expr = expr.when(d <= F.lit(hi), F.lit(f"{lo}-{hi}"))
    return expr.otherwise(F.lit(f"{DURATION_BUCKETS[-1][1] + 1}+"))


HISTOGRAM_STATUSES = ("ok", "unknown_vendor", "no_duration")


def duration_histogram_by_vendor(ledger: DataFrame) -> DataFrame:
    """Call durations per vendor in fixed buckets, with each bucket's share
    of the vendor's calls (calls whose single carrier row names the vendor)."""
    calls = ledger.where(F.col("status").isin(*HISTOGRAM_STATUSES))
    counts = calls.groupBy("vendor", duration_bucket(F.col("duration_seconds")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("calls")
    )
    per_vendor = Window.partitionBy("vendor")
    return counts.select(
        "vendor",
        "bucket",
        F.col("calls").cast("long"),
        (F.col("calls") / F.sum("calls").over(per_vendor)).cast("double").alias("share"),
    )


def daily_traffic_by_country(ledger: DataFrame) -> DataFrame:
    """Calls, minutes, billing and cost per UTC call day and client country."""
    ok = ok_calls(ledger).withColumn("day", utc_date(F.col("call_start")))
    sums = ok.groupBy("day", "country").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("client_minutes").alias("minutes"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
    )
    return sums.select(
        "day",
        "country",
        F.col("calls").cast("long"),
        F.col("minutes").cast("long").alias("billed_minutes"),
        rating.money(F.col("revenue")).alias("total_billing"),
        rating.money(F.col("cost")).alias("total_cost"),
    )


def origin_class(called_from: F.Column) -> F.Column:
    return F.when(rating.is_mobile(called_from), F.lit("mobile")).otherwise(F.lit("landline"))


def hourly_traffic_profile(ledger: DataFrame) -> DataFrame:
    """Calls and billing by UTC hour of day and origin class."""
    ok = ok_calls(ledger)
    sums = ok.groupBy(
        utc_hour(F.col("call_start")).alias("hour"), origin_class(F.col("called_from")).alias("origin")
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_seconds").alias("seconds"),
        F.sum("revenue").alias("revenue"),
    )
    # One row per hour and origin, 48 at most, so one task can add them up.
    all_calls = F.sum("calls").over(Window.partitionBy())
    return sums.select(
        F.col("hour").cast("int"),
        "origin",
        F.col("calls").cast("long"),
        F.col("seconds").cast("long"),
        rating.money(F.col("revenue")).alias("total_billing"),
        (F.col("calls") / all_calls).cast("double").alias("share_of_calls"),
    )


def vendor_share_by_country(ledger: DataFrame) -> DataFrame:
    """Each vendor's share of ok calls and cost within each client country."""
    sums = ok_calls(ledger).groupBy("country", "vendor").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("billed_seconds").alias("billed"),
        F.sum("cost").alias("cost"),
    )
    country = Window.partitionBy("country")
    country_cost = F.sum("cost").over(country)
    return sums.select(
        "country",
        "vendor",
        F.col("calls").cast("long"),
        F.col("billed").cast("long").alias("billed_seconds"),
        rating.money(F.col("cost")).alias("total_cost"),
        (F.col("calls") / F.sum("calls").over(country)).cast("double").alias("call_share"),
        F.when(country_cost != F.lit(0), F.col("cost").cast("double") / country_cost.cast("double")).alias(
            "cost_share"
        ),
    )


def origin_mix_by_client(ledger: DataFrame) -> DataFrame:
    """Per customer, mobile versus other calls and revenue."""
    m = rating.is_mobile(F.col("called_from"))
    sums = ok_calls(ledger).groupBy("customer").agg(
        F.count(F.when(m, F.lit(1))).alias("mobile_calls"),
        F.count(F.when(~m, F.lit(1))).alias("other_calls"),
        F.sum(F.when(m, F.col("revenue"))).alias("mr"),
        F.sum(F.when(~m, F.col("revenue"))).alias("orv"),
    )
    return sums.select(
        "customer",
        F.col("mobile_calls").cast("long"),
        F.col("other_calls").cast("long"),
        rating.money(F.col("mr")).alias("mobile_revenue"),
        rating.money(F.col("orv")).alias("other_revenue"),
        (F.col("mobile_calls") / (F.col("mobile_calls") + F.col("other_calls"))).cast("double").alias(
            "mobile_call_share"
        ),
    )


def number_type_mix_by_client(ledger: DataFrame) -> DataFrame:
    """Per customer and carrier number type: calls, billing, cost and the
    type's share of the customer's revenue."""
    sums = _sums(ok_calls(ledger), ["customer", "number_type"])
    customer_revenue = F.sum("revenue").over(Window.partitionBy("customer"))
    return sums.select(
        "customer",
        "number_type",
        F.col("calls").cast("long"),
        rating.money(F.col("revenue")).alias("total_billing"),
        rating.money(F.col("cost")).alias("total_cost"),
        F.when(customer_revenue != F.lit(0), F.col("revenue").cast("double") / customer_revenue.cast("double")).alias(
            "revenue_share"
        ),
    )


def top_accounts_by_minutes(traffic: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` accounts by billed client minutes, with their share.

    The top rows come from a distributed top-k (``orderBy().limit()``), so the
    final ranking window sees at most ``top`` rows.
    """
    sums = traffic.groupBy("account_id").agg(
        F.sum("client_minutes").alias("minutes"),
        F.sum("calls").alias("calls"),
        F.sum("revenue").alias("revenue"),
    )
    best = sums.orderBy(F.col("minutes").desc(), F.col("account_id").asc()).limit(top)
    total = sums.agg(F.sum("minutes").alias("all_minutes"))
    rank = F.row_number().over(Window.orderBy(F.col("minutes").desc(), F.col("account_id").asc()))
    return single_row_join(best, total).select(
        "account_id",
        F.col("minutes").cast("long").alias("billed_minutes"),
        F.col("calls").cast("long"),
        rating.money(F.col("revenue")).alias("total_billing"),
        (F.col("minutes") / F.col("all_minutes")).cast("double").alias("minute_share"),
        rank.cast("int").alias("rank"),
    )


def vendor_monthly_cost(ledger: DataFrame) -> DataFrame:
    """Carrier cost and billed seconds per vendor and UTC call month."""
    ok = ok_calls(ledger).withColumn("call_month", utc_month(F.col("call_start")))
    sums = ok.groupBy("vendor", "call_month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("billed_seconds").alias("billed"),
        F.sum("cost").alias("cost"),
    )
    return sums.select(
        "vendor",
        "call_month",
        F.col("calls").cast("long"),
        F.col("billed").cast("long").alias("billed_seconds"),
        rating.money(F.col("cost")).alias("total_cost"),
    )


def client_call_profile(ledger: DataFrame) -> DataFrame:
    """Per customer: average call length, minutes per call, revenue per minute."""
    sums = ok_calls(ledger).groupBy("customer").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.sum("client_minutes").alias("minutes"),
        F.sum("revenue").alias("revenue"),
        F.max("duration_seconds").alias("max_duration"),
    )
    return sums.select(
        "customer",
        F.col("calls").cast("long"),
        F.col("avg_duration").cast("double"),
        (F.col("minutes") / F.col("calls")).cast("double").alias("minutes_per_call"),
        F.when(F.col("minutes") != F.lit(0), F.col("revenue").cast("double") / F.col("minutes")).alias(
            "revenue_per_minute"
        ),
        F.col("max_duration").cast("long"),
    )
