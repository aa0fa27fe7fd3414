"""Every legacy report and the main ledger analyses on a hand-checked
quarter, against figures worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.worked_example import write_tables
from tollbook import jobs


def D(text):
    return None if text is None else Decimal(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("quarter"))
    write_tables(spark, root)
    return root


def rows(spark, folder, name):
    return sorted((tuple(r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)


def expect(*items):
    return sorted(items, key=repr)


def test_billing_by_client(spark, folder):
    assert rows(spark, folder, "billing_by_client") == expect(
        ("Acme", D("3.00")), ("Bolt", D("0.30")), ("Cora", D("1.01")), ("Dune", D("0.00")), ("Echo", D("0.90"))
    )


def test_margin_by_country_keeps_the_fanout(spark, folder):
    assert rows(spark, folder, "margin_by_country") == expect(
        ("DE", D("2.02"), D("0.45"), D("77.72")),
        ("UK", D("3.30"), D("0.74"), D("77.58")),
        ("US", D("7.20"), D("0.94"), D("86.94")),
    )


def test_cost_by_vendor_truncates_vendor_five(spark, folder):
    assert rows(spark, folder, "cost_by_vendor") == expect(
        ("Vendor 1", D("0.59")),
        ("Vendor 2", D("0.09")),
        ("Vendor 3", D("0.36")),
        ("Vendor 4", D("0.20")),
        ("Vendor 5", D("0.15")),
        ("Vendor 9", None),
    )


def test_margin_by_vendor(spark, folder):
    assert rows(spark, folder, "margin_by_vendor") == expect(
        ("Vendor 1", D("6.60"), D("0.74"), D("88.79")),
        ("Vendor 2", D("0.00"), D("0.09"), None),
        ("Vendor 3", D("2.02"), D("0.36"), D("82.18")),
        ("Vendor 4", D("0.60"), D("0.20"), D("66.67")),
        ("Vendor 5", D("2.40"), D("0.74"), D("69.17")),
        ("Vendor 9", D("0.90"), None, None),
    )


def test_margin_by_number_type(spark, folder):
    assert rows(spark, folder, "margin_by_number_type") == expect(
        ("DID", D("7.50"), D("2.26"), D("69.87")), ("ITFS", D("5.02"), D("1.17"), D("76.69"))
    )


def test_margin_by_country_vendor_client(spark, folder):
    assert rows(spark, folder, "margin_by_country_vendor_client") == expect(
        ("DE", "Vendor 2", "Dune", D("0.00"), D("0.09"), D("0.00")),
        ("DE", "Vendor 3", "Cora", D("2.02"), D("0.36"), D("82.18")),
        ("UK", "Vendor 5", "Acme", D("2.40"), D("0.74"), D("69.17")),
        ("UK", "Vendor 9", "Echo", D("0.90"), None, None),
        ("US", "Vendor 1", "Acme", D("6.60"), D("0.74"), D("88.79")),
        ("US", "Vendor 4", "Bolt", D("0.60"), D("0.20"), D("66.67")),
    )


def test_ledger_has_one_row_per_call_with_status(spark, folder):
    ledger = jobs.call_ledger(spark, folder).toPandas()
    assert len(ledger) == 11
    assert ledger["status"].value_counts().to_dict() == {
        "ok": 8,
        "no_duration": 1,
        "unknown_vendor": 1,
        "no_client_rate": 1,
    }
    assert ledger.loc[ledger["account_id"] == 7, "status"].tolist() == ["no_client_rate"]
    assert sum(ledger["revenue"].dropna()) == Decimal("4.305")
    assert sum(ledger["cost"].dropna()) == Decimal("1.536")


def test_ledger_margin_by_country(spark, folder):
    assert rows(spark, folder, "ledger_margin_by_country") == expect(
        ("DE", D("1.01"), D("0.45"), D("55.45"), 2),
        ("UK", D("0.80"), D("0.30"), D("62.50"), 1),
        ("US", D("2.50"), D("0.79"), D("68.40"), 5),
    )


def test_rate_scenarios_and_target(spark, folder):
    impact = {r[0]: r for r in jobs.rate_change_impact(spark, folder).collect()}
    assert tuple(impact["baseline"])[1:4] == (D("4.31"), D("1.54"), D("64.27"))
    assert tuple(impact["mobile_10_landline_5"])[1:4] == (D("4.66"), D("1.54"), D("66.95"))
    check = {r[0]: r for r in jobs.margin_target_check(spark, folder).collect()}
    assert check["mobile_10_landline_5"]["gap"] == D("-8.05")
    assert check["mobile_10_landline_5"]["meets_target"] is False


def test_required_rate_increase(spark, folder):
    assert dict(jobs.required_rate_increase(spark, folder).collect()) == {
        "both": 4272,
        "mobile": 6568,
        "landline": 12220,
    }


def test_client_profit_ranking(spark, folder):
    ranked = [(r["customer"], r["gross_profit"]) for r in jobs.client_profit_ranking(spark, folder).collect()]
    assert ranked == [("Acme", D("2.11")), ("Cora", D("0.65")), ("Bolt", D("0.10")), ("Dune", D("-0.09"))]


def test_cheapest_vendor_moves_only_account_three(spark, folder):
    moved = [r for r in jobs.cheapest_vendor(spark, folder).collect() if r["saving"]]
    assert [(r["account_id"], r["vendor"], r["best_vendor"]) for r in moved] == [(3, "Vendor 4", "Vendor 1")]
    assert (moved[0]["current_cost"], moved[0]["best_cost"]) == (D("0.198"), D("0.072"))
