"""Repeated rate rows, empty and odd customers, sub-cent cost groups and
empty inputs, each on a variant of the hand-checked quarter."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.worked_example import CALLS, CARRIER_RATES, CLIENT_RATES, write_tables
from tollbook import jobs
from tollbook.operators.broadcast import join_every_row


@pytest.fixture
def make_folder(spark, tmp_path_factory):
    def make(**overrides):
        root = str(tmp_path_factory.mktemp("variant"))
        write_tables(spark, root, **overrides)
        return root

    return make


def test_reports_of_one_run_equal_the_single_reports(spark, make_folder, tmp_path):
    """Also with missing names, accounts and durations, half cents, and accounts on several card rows."""
    calls = {
        "calls_jan": [*CALLS["calls_jan"], ("", 4, 61, "Landline"), ("Acme", None, 61, "Mobile"), ("Cora", 4, 61, None)],
        "calls_feb": [*CALLS["calls_feb"], ("Gale", 4, None, None), ("Acme", 8, 61, "Mobile"), ("Acme", 8, 61, "mobile")],
        "calls_mar": CALLS["calls_mar"],
    }
    folder = make_folder(
        calls=calls,
        client_rates=[*CLIENT_RATES, CLIENT_RATES[3], (1, "UK", "0.115", "0.335"), (8, None, "0.005", "0.335")],
        carrier_rates=[
            *CARRIER_RATES,
            CARRIER_RATES[3],
            (1, "Vendor 1", "US", "ITFS", "0.004", "0.002"),
            (4, "Vendor 3", "DE", None, "0.005", "0.002"),
            (8, None, None, "DID", "0.004", "0.002"),
        ],
    )
    inputs = jobs.Inputs(spark, folder)
    for name, report in inputs.legacy_reports(inputs.call_groups(f"{tmp_path}/groups"), str(tmp_path)).items():
        rows = sorted(map(str, report.collect()))
        assert rows
        assert rows == sorted(map(str, getattr(jobs, name)(spark, folder).collect())), name


def test_repeated_client_row_multiplies_legacy_billing_and_blocks_the_ledger(spark, make_folder):
    folder = make_folder(client_rates=CLIENT_RATES + [CLIENT_RATES[0]])
    billing = dict(jobs.billing_by_client(spark, folder).collect())
    assert billing["Acme"] == Decimal("5.20")
    ledger = jobs.call_ledger(spark, folder).toPandas()
    assert set(ledger.loc[ledger["account_id"] == 1, "status"]) == {"ambiguous_rate"}
    assert ledger.loc[ledger["account_id"] == 1, "revenue"].isna().all()


def test_empty_and_spaced_customers_are_kept_apart(spark, make_folder):
    calls = {
        "calls_jan": [("", 1, 61, "Mobile"), ("Acme ", 1, 61, "Mobile"), ("Acme", 1, 61, "Mobile")],
        "calls_feb": [],
        "calls_mar": [],
    }
    billing = dict(jobs.billing_by_client(spark, make_folder(calls=calls)).collect())
    assert billing == {"": Decimal("1.00"), "Acme ": Decimal("1.00"), "Acme": Decimal("1.00")}


def test_sub_cent_cost_groups_vanish_in_the_legacy_report(spark, make_folder):
    calls = {"calls_jan": [("Dune", 5, 1, "Mobile"), ("Dune", 5, 2, "Mobile")], "calls_feb": [], "calls_mar": []}
    folder = make_folder(calls=calls)
    assert dict(jobs.cost_by_vendor(spark, folder).collect()) == {"Vendor 2": Decimal("0.00")}
    ledger = {r["vendor"]: r["total_cost"] for r in jobs.ledger_margin_by_vendor(spark, folder).collect()}
    assert ledger == {"Vendor 2": Decimal("0.01")}


@pytest.mark.parametrize(
    "name",
    [
        "stage_calls",
        "billing_by_client",
        "margin_by_country",
        "cost_by_vendor",
        "call_ledger",
        "ledger_margin_by_country",
        "unrated_traffic",
        "quarantine_bad_calls",
        "incremental_month_load",
        "invoice_merge",
        "streaming_call_rating",
        "streaming_daily_margin",
        "streaming_client_spend",
        "streaming_hourly_vendor_cost",
        "spend_threshold_alerts",
    ],
)
def test_empty_call_files_give_empty_results(spark, make_folder, name):
    folder = make_folder(calls={table: [] for table in CALLS})
    assert getattr(jobs, name)(spark, folder).count() == 0


def test_call_file_with_a_renamed_column_is_refused(spark, make_folder):
    folder = make_folder()
    calls = spark.read.parquet(f"{folder}/calls_jan.parquet").withColumnRenamed("customer", "client")
    other = make_folder()
    calls.write.mode("overwrite").parquet(f"{other}/calls_jan.parquet")
    with pytest.raises(ValueError, match="calls_jan lacks the columns customer"):
        jobs.stage_calls(spark, other)


def test_join_without_a_key_refuses_a_large_table(spark):
    assert join_every_row(spark.range(3), spark.range(2).toDF("n"), max_rows=2).count() == 6
    with pytest.raises(ValueError, match="2 rows at most"):
        join_every_row(spark.range(3), spark.range(3).toDF("n"), max_rows=2)
