"""Jobs whose result SQL cannot state exactly: sketches, samples, models,
graph labels and plans. Each is checked against a brute-force computation
over the same rows, an exact special case, or its stated error bound."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollbook import jobs
from tollbook.functions.names import fold_name
from tollbook.operators.components import min_label_components
from tollbook.plans import estimates, vendors
from tollbook.plans.ledger import ok_calls, replace_period

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def source_dir(data_root):
    return os.path.join(data_root, SCALE)


@pytest.fixture(scope="module")
def inputs(spark, source_dir):
    return jobs.Inputs(spark, source_dir)


@pytest.fixture(scope="module")
def ok_pdf(inputs):
    pdf = ok_calls(inputs.ledger()).toPandas()
    pdf["revenue"] = pdf["revenue"].astype(float)
    pdf["cost"] = pdf["cost"].astype(float)
    return pdf


@pytest.fixture(scope="module")
def staged_pdf(inputs):
    return inputs.staged().toPandas()


def test_duration_percentiles_within_rank_bound(spark, source_dir, ok_pdf):
    accuracy = 10000
    result = jobs.approx_duration_percentiles_by_vendor(spark, source_dir).toPandas()
    assert set(result["vendor"]) == set(ok_pdf["vendor"])
    for row in result.itertuples():
        durations = np.sort(ok_pdf.loc[ok_pdf["vendor"] == row.vendor, "duration_seconds"].to_numpy())
        n = len(durations)
        assert row.calls == n
        slack = n / accuracy + 1
        for p, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in durations
            below = int(np.searchsorted(durations, value, side="left"))
            upto = int(np.searchsorted(durations, value, side="right"))
            assert below <= math.ceil(p * n) + slack
            assert upto >= p * n - slack


def test_distinct_accounts_by_day_close_to_exact(spark, source_dir, staged_pdf):
    result = jobs.approx_distinct_accounts_by_day(spark, source_dir).toPandas()
    days = staged_pdf.assign(day=pd.to_datetime(staged_pdf["call_start"]).dt.date)
    exact = days.groupby("day").agg(
        calls=("call_start", "size"), accounts=("account_id", "nunique"), customers=("customer", "nunique")
    )
    assert len(result) == len(exact)
    for row in result.itertuples():
        truth = exact.loc[row.day]
        assert row.calls == truth["calls"]
        for estimate, true in ((row.accounts_estimate, truth["accounts"]), (row.customers_estimate, truth["customers"])):
            assert abs(estimate - true) <= max(2.0, 0.05 * true)


def test_heavy_hitters_on_staged_calls(spark, source_dir, staged_pdf):
    counts = staged_pdf["account_id"].dropna().value_counts()
    n = int(counts.sum())
    result = jobs.heavy_hitter_accounts(spark, source_dir).toPandas().set_index("account_id")
    for account, true in counts.items():
        if true >= 0.01 * n:
            assert account in result.index
    for account, row in result.iterrows():
        true = int(counts.get(account, 0))
        assert true >= (0.01 - 0.001) * n
        assert abs(row["calls_estimate"] - true) <= 0.0005 * n + 1
        assert row["share_estimate"] == pytest.approx(row["calls_estimate"] / n)


def test_heavy_hitters_find_a_key_holding_a_third_of_rows(spark):
    # Made-up traffic: account 7 carries every third row, every other row is
    # its own account.
    rows = spark.range(0, 30000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("account_id")
    )
    found = estimates.heavy_hitter_accounts(rows).toPandas()
    assert list(found["account_id"]) == [7]
    assert abs(found["calls_estimate"][0] - 10000) <= 0.0005 * 30000 + 1


def test_sampled_margin_at_full_fraction_is_exact(inputs, ok_pdf):
    full = estimates.sampled_margin_estimate(inputs.staged(), inputs.ledger, fraction=1.0, seed=1).toPandas()
    exact = ok_pdf.groupby("country", dropna=False).agg(
        calls=("revenue", "size"), revenue=("revenue", "sum"), cost=("cost", "sum")
    )
    assert len(full) == len(exact)
    for row in full.itertuples():
        key = row.country if row.country is not None else np.nan
        truth = exact.loc[key] if row.country is not None else exact[exact.index.isna()].iloc[0]
        assert row.sampled_calls == truth["calls"]
        assert row.est_billing == pytest.approx(truth["revenue"], abs=1e-6)
        assert row.est_cost == pytest.approx(truth["cost"], abs=1e-6)


def test_sampled_margin_sample_size_is_binomial(inputs, ok_pdf):
    sample = estimates.sampled_margin_estimate(inputs.staged(), inputs.ledger, fraction=0.01, seed=42).toPandas()
    n = len(ok_pdf)
    expected, sigma = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
    assert abs(sample["sampled_calls"].sum() - expected) <= 5 * sigma + 1


def _union_find(pairs: list[tuple[int, str]]) -> dict[int, int]:
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for account, name in pairs:
        a, b = find(("a", account)), find(("n", name))
        if a != b:
            parent[b] = a
    members: dict = {}
    for account, _ in pairs:
        members.setdefault(find(("a", account)), set()).add(account)
    return {acc: min(group) for group in members.values() for acc in group}


def test_components_of_made_up_graph(spark):
    # Made-up links: a chain of 60 accounts sharing names pairwise, two small
    # groups, a lone account and a repeated edge.
    chain = [(i, f"chain{i}") for i in range(1, 61)] + [(i + 1, f"chain{i}") for i in range(1, 60)]
    small = [(100, "x"), (101, "x"), (101, "y"), (102, "y"), (200, "z"), (300, "w"), (300, "w")]
    edges = spark.createDataFrame(chain + small, "account_id long, name string")
    labels = dict(min_label_components(edges, "account_id", "name").toPandas().values.tolist())
    assert labels == _union_find(chain + small)
    assert labels[60] == 1 and labels[102] == 100 and labels[300] == 300


def test_components_of_a_long_chain_with_ids_rising_from_both_ends(spark):
    order = [i // 2 if i % 2 == 0 else 999 - i // 2 for i in range(1000)]
    chain = sorted(range(1000), key=lambda i: order[i])
    edges = [(a, f"n{i}") for i, pair in enumerate(zip(chain, chain[1:])) for a in pair]
    labels = min_label_components(spark.createDataFrame(edges, "account_id long, name string"), "account_id", "name")
    assert {tuple(r) for r in labels.collect()} == {(i, 0) for i in range(1000)}


def test_billing_entities_match_union_find(spark, source_dir, inputs):
    pairs = (
        inputs.staged()
        .where(F.col("account_id").isNotNull())
        .select("account_id", fold_name(F.col("customer")).alias("name"))
        .distinct()
        .toPandas()
    )
    pair_list = [(int(a), n) for a, n in pairs.itertuples(index=False)]
    truth = _union_find(pair_list)
    result = jobs.billing_entity_components(spark, source_dir).toPandas()
    assert dict(zip(result["account_id"], result["entity_id"])) == truth
    names_by_entity: dict = {}
    for account, name in pair_list:
        names_by_entity.setdefault(truth[account], set()).add(name)
    for row in result.itertuples():
        assert row.entity_accounts == sum(1 for v in truth.values() if v == row.entity_id)
        assert row.entity_names == len(names_by_entity[row.entity_id])


def test_revenue_forecast_of_steady_billing_ignores_late_calls(spark):
    rows = [("steady", f"2026-0{m}-10", Decimal("100"), "ok") for m in (1, 2, 3)]
    rows.append(("steady", "2025-12-30", Decimal("2"), "ok"))
    ledger = spark.createDataFrame(rows, "customer string, day string, revenue decimal(38,6), status string").withColumn(
        "call_start", F.col("day").cast("timestamp")
    )
    assert [r.forecast_billing for r in estimates.client_revenue_forecast(ledger).collect()] == [Decimal("100.00")]


def test_revenue_forecast_matches_least_squares(spark, source_dir, ok_pdf):
    ok_pdf = ok_pdf[pd.to_datetime(ok_pdf["call_start"]) >= "2026-01-01"]
    months = pd.to_datetime(ok_pdf["call_start"])
    index = months.dt.year * 12 + months.dt.month
    x0, x1 = int(index.min()), int(index.max())
    span = x1 - x0 + 1
    monthly = ok_pdf.assign(x=index - x0).groupby(["customer", "x"])["revenue"].sum()
    result = jobs.client_revenue_forecast(spark, source_dir).toPandas().set_index("customer")
    assert set(result.index) == set(ok_pdf["customer"])
    for customer, row in result.iterrows():
        y = np.zeros(span)
        for x, value in monthly.loc[customer].items():
            y[int(x)] = value
        if span > 1:
            slope, intercept = np.polyfit(np.arange(span), y, 1)
        else:
            slope, intercept = 0.0, y[0]
        assert row["months"] == span
        assert float(row["avg_monthly_billing"]) == pytest.approx(y.mean(), abs=0.006)
        assert float(row["last_month_billing"]) == pytest.approx(y[-1], abs=0.006)
        assert float(row["forecast_billing"]) == pytest.approx(max(intercept + slope * span, 0.0), abs=0.011)


def test_cost_anomalies_flag_only_the_outlier(spark):
    # Made-up ledger rows: nine accounts in one peer group, each with one
    # 60-second mobile call; account 9 pays ten times the usual price.
    prices = [1.00, 1.02, 0.98, 1.01, 0.99, 1.03, 0.97, 1.00, 10.00]
    rows = [
        (i + 1, "V1", "XX", "Mobile", 60, 60, Decimal(str(p)), "ok") for i, p in enumerate(prices)
    ] + [(50, "V1", "XX", "Mobile", 60, 60, Decimal("99"), "unknown_vendor")]
    schema = T.StructType(
        [
            T.StructField("account_id", T.LongType()),
            T.StructField("vendor", T.StringType()),
            T.StructField("carrier_country", T.StringType()),
            T.StructField("called_from", T.StringType()),
            T.StructField("duration_seconds", T.LongType()),
            T.StructField("billed_seconds", T.LongType()),
            T.StructField("cost", T.DecimalType(38, 6)),
            T.StructField("status", T.StringType()),
        ]
    )
    flagged = estimates.call_cost_anomalies(spark.createDataFrame(rows, schema)).toPandas()
    assert list(flagged["account_id"]) == [9]
    assert flagged["peer_accounts"][0] == 9
    assert float(flagged["excess_cost"][0]) == pytest.approx(9.0, abs=0.05)


def test_cost_anomalies_among_equal_prices_small_groups_and_null_countries(spark):
    # Made-up ledger rows: all peers pay 1.00 but one; country NULL; a group of three.
    rows = [(i, "V1", None, "1.00") for i in range(9)] + [(9, "V1", None, "10.00")]
    rows += [(20, "V1", "YY", "1.00"), (21, "V1", "YY", "1.00"), (22, "V1", "YY", "8.00")]
    ledger = spark.createDataFrame(rows, "account_id long, vendor string, carrier_country string, price string").select(
        "*",
        F.lit("Mobile").alias("called_from"),
        F.lit(60).cast("long").alias("duration_seconds"),
        F.col("price").cast("decimal(38,6)").alias("cost"),
        F.lit("ok").alias("status"),
    )
    assert {r.account_id for r in estimates.call_cost_anomalies(ledger).collect()} == {9, 22}


def test_margin_pivot_agrees_with_its_parts(spark, source_dir):
    pivot = jobs.margin_pivot(spark, source_dir).toPandas()
    totals = pivot.groupby("grouped_by")["calls"].sum()
    assert len(totals) == 16 and totals.nunique() == 1
    columns = ["vendor", "calls", "total_billing", "total_cost"]
    by_vendor = jobs.ledger_margin_by_vendor(spark, source_dir).toPandas()[columns]
    part = pivot[pivot["grouped_by"] == "vendor"][columns]
    assert sorted(map(str, part.values.tolist())) == sorted(map(str, by_vendor.values.tolist()))


def test_reallocation_moves_just_enough_traffic(spark):
    """Made-up figures: 300 billed at a cost of 150; a target of 75% needs a saving of 75."""
    traffic = spark.sql(
        """SELECT *, 'FR' AS carrier_country, 'Fixed' AS number_type, 60L AS duration_seconds,
                  CAST(NULL AS string) AS called_from, 1L AS calls
           FROM VALUES (1L, 'A', 100, 60), (2L, 'B', 100, 50), (3L, 'C', 100, 30), (4L, 'D', 0, 10)
                AS t(account_id, vendor, revenue, cost)"""
    )
    rules = spark.createDataFrame(
        [(v, None, 1, "up") for v in "ABCD"], "vendor string, minimum_seconds long, step_seconds long, direction string"
    )
    rate = "decimal(18,6)"
    cards = spark.createDataFrame(
        [(4, "D", "FR", "Fixed", Decimal("0.1"), Decimal("0.1"))],
        f"account_id long, vendor string, country string, number_type string, mobile_rate {rate}, landline_rate {rate}",
    )

    def plan(target):
        moves = vendors.vendor_reallocation_plan(traffic, cards, rules, Decimal(target)).orderBy("priority").collect()
        assert [(m.from_vendor, m.to_vendor, m.saving) for m in moves] == [
            ("A", "D", 54), ("B", "D", 44), ("C", "D", 24), ("D", "D", 4)
        ][: len(moves)]
        return [m.selected for m in moves], [m.margin_after_pct for m in moves]

    assert plan("0.75") == ([True, True, False, False], [Decimal("68.00"), Decimal("82.67"), Decimal("90.67"), Decimal("92.00")])
    assert plan("0.68")[0] == [True, False, False, False]
    assert not any(plan("0.5")[0])
    assert all(plan("0.99")[0])


def test_reallocation_saves_what_the_cheapest_vendors_save(spark, source_dir):
    plan = jobs.vendor_reallocation_plan(spark, source_dir).toPandas()
    cheapest = jobs.cheapest_vendor(spark, source_dir).toPandas()
    assert float(plan["saving"].sum()) == pytest.approx(float(cheapest["saving"].sum()), abs=0.01 * len(plan) + 0.01)


def test_accounts_are_counted_before_they_meet_the_cards(spark, source_dir):
    """One scan of each call file, and calls grouped below the join, so no account fills a task."""
    for job in (jobs.cheapest_vendor, jobs.vendor_reallocation_plan, jobs.ledger_margin_by_account, jobs.loss_making_accounts):
        plan = job(spark, source_dir)._jdf.queryExecution().optimizedPlan().toString()
        scans = [i for i, line in enumerate(plan.splitlines()) if "call_start" in line and "Relation" in line]
        joins = [i for i, line in enumerate(plan.splitlines()) if "Join LeftOuter" in line and "account_id" in line]
        groups = [i for i, line in enumerate(plan.splitlines()) if "Aggregate" in line and "duration_seconds" in line]
        assert joins and any(joins[0] < g < scans[0] for g in groups), job.__name__


def test_a_month_delivered_again_without_calls_is_emptied(spark, tmp_path):
    rows = spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "period string, n int")
    path = str(tmp_path / "table")
    for period in ("2024-01", "2024-02", "2024-02"):
        replace_period(rows.where(rows.period == period), path, period)
    replace_period(rows.limit(0), path, "2024-01")
    assert [tuple(r) for r in spark.read.schema(rows.schema).parquet(path).select("period", "n").collect()] == [("2024-02", 2)]


def test_monthly_run_writes_each_report_whole(spark, source_dir):
    written = jobs.monthly_report_run(spark, source_dir).toPandas()
    assert sorted(written["report"]) == sorted(
        [
            "billing_by_client",
            "margin_by_country",
            "cost_by_vendor",
            "margin_by_vendor",
            "margin_by_number_type",
            "margin_by_country_vendor_client",
        ]
    )
    for row in written.itertuples():
        stored = spark.read.parquet(row.path)
        fresh = getattr(jobs, row.report)(spark, source_dir)
        assert stored.count() == row.rows == fresh.count()
        assert stored.exceptAll(fresh).count() == 0
        assert fresh.exceptAll(stored).count() == 0
