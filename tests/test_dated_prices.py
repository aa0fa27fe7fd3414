"""Dated prices, carrier checks, statements and releases against figures worked out by hand.

All calls, prices and invoices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import worked_example
from tests.worked_example import UTC, VENDOR_RULES, write_tables
from tollbook import jobs
from tollbook.operators.running import running_sums
from tollbook.plans import carriers, price_changes, quarter, statements
from tollbook.plans.report_book import book_lines, write_in_order
from tollbook.sources import releases, schemas

MICROSECOND = dt.timedelta(microseconds=1)


def D(text):
    return None if text is None else Decimal(text)


def at(month, day, hour=0, minute=0, second=0):
    return dt.datetime(2026, month, day, hour, minute, second, tzinfo=UTC)


@pytest.fixture(scope="module")
def terms(spark):
    """Account 1 changes price twice, 2 has two prices on one day, 3 starts within the quarter, 4 has no client price."""
    jan, feb, mar, may = (dt.date(2026, m, 1) for m in (1, 2, 3, 5))
    client = [
        (1, "US", "0.10", "0.05", jan),
        (1, "US", "0.20", "0.10", feb),
        (1, "US", "0.40", "0.20", mar),
        (1, "US", "9", "9", may),
        (1, "US", "8", "8", None),
        (2, "UK", "0.10", "0.10", jan),
        (2, "UK", "0.10", "0.10", feb),
        (2, "DE", "0.30", "0.30", feb),
        (2, "UK", "0.30", "0.30", mar),
        (3, "US", "0.10", "0.10", feb),
    ]
    carrier = [(a, "Vendor 2", "US", "DID", "0.001", "0.001", dt.date(2025, 12, 1)) for a in (1, 2, 3, 4)]
    carrier.append((1, "Vendor 3", "US", "DID", "0.002", "0.002", dt.date(2026, 3, 15)))
    return (
        spark.createDataFrame([(a, c, D(m), D(l), f) for a, c, m, l, f in client], schemas.CLIENT_RATE_HISTORY),
        spark.createDataFrame([(a, v, c, t, D(m), D(l), f) for a, v, c, t, m, l, f in carrier], schemas.CARRIER_RATE_HISTORY),
        spark.createDataFrame(VENDOR_RULES, schemas.VENDOR_RULES),
    )


def staged(spark, calls):
    rows = [("Jan", *call) for call in calls]
    return spark.createDataFrame(rows, schemas.STAGED_CALLS)


def test_a_call_pays_the_price_of_the_utc_day_it_started(spark, terms):
    calls = [
        ("A", 1, 60, "Mobile", at(2, 1) - MICROSECOND),
        ("A", 1, 60, "Mobile", at(2, 1)),
        ("A", 1, 60, "Mobile", at(2, 1)),
        ("A", 1, 61, None, at(3, 15)),
        ("B", 2, 60, "Mobile", at(1, 31)),
        ("B", 2, 60, "Mobile", at(2, 28)),
        ("B", 2, 60, "Mobile", at(3, 1)),
        ("C", 3, 60, "Mobile", at(1, 31)),
        ("C", 4, 60, "Mobile", at(2, 1)),
        ("C", None, 60, "Mobile", at(2, 1)),
    ]
    rows = price_changes.dated_ledger(staged(spark, calls), *terms).collect()
    got = {(r.account_id, r.call_start.astimezone(UTC), r.status, r.revenue, r.cost, str(r.client_from)) for r in rows}
    assert len(rows) == len(calls)
    assert got == {
        (1, at(2, 1) - MICROSECOND, "ok", D("0.10"), D("0.06"), "2026-01-01"),
        (1, at(2, 1), "ok", D("0.20"), D("0.06"), "2026-02-01"),
        (1, at(3, 15), "ok", D("0.40"), D("0.24"), "2026-03-01"),
        (2, at(1, 31), "ok", D("0.10"), D("0.06"), "2026-01-01"),
        (2, at(2, 28), "ambiguous_rate", None, None, "2026-02-01"),
        (2, at(3, 1), "ok", D("0.30"), D("0.06"), "2026-03-01"),
        (3, at(1, 31), "no_client_rate", None, None, "None"),
        (4, at(2, 1), "no_client_rate", None, None, "None"),
        (None, at(2, 1), "no_client_rate", None, None, "None"),
    }


def test_rebilling_leaves_calls_without_a_dated_price_as_billed(spark, terms):
    card = terms[0].where("effective_from = '2026-03-01' OR account_id = 3").drop("effective_from")
    carrier_card = terms[1].where("effective_from < '2026-01-01'").drop("effective_from")
    calls = [("A", 1, 60, "Mobile", at(2, 1)), ("A", 3, 60, "Mobile", at(2, 1)), ("A", 3, 60, "Mobile", at(1, 2)), ("A", 1, 60, "Mobile", at(3, 2))]
    rows = price_changes.rebilling_adjustments(staged(spark, calls), card, carrier_card, *terms).collect()
    assert {tuple(r) for r in rows} == {
        ("A", "2026-01", 1, 1, 0, D("0.10"), D("0.10"), D("0.00")),
        ("A", "2026-02", 2, 0, 1, D("0.50"), D("0.30"), D("-0.20")),
        ("A", "2026-03", 1, 0, 0, D("0.40"), D("0.40"), D("0.00")),
    }


def test_price_change_skips_periods_without_calls(spark, terms):
    # No call in February, so March is compared with January.
    calls = [("A", 1, 60, "Mobile", at(1, 5)), ("A", 1, 120, "Mobile", at(1, 5)), ("A", 1, 60, "Mobile", at(1, 6)), ("A", 1, 60, "Mobile", at(3, 2))]
    (row,) = price_changes.price_change_effect(price_changes.priced_at_start(staged(spark, calls), *terms)).collect()
    assert (row.account_id, str(row.changed_on)) == (1, "2026-03-01")
    assert (row.mobile_rate_before, row.mobile_rate_after) == (D("0.1"), D("0.4"))
    assert (row.minutes_per_day_before, row.minutes_per_day_after) == (2.0, 1.0)
    assert (row.margin_before, row.margin_after) == (D("40.00"), D("85.00"))


def test_profit_change_splits_into_traffic_prices_and_carrier(spark, terms):
    calls = [("A", 1, 60, "Mobile", at(2, 3)), ("A", 1, 60, "Mobile", at(3, 20)), ("A", 1, 60, "Mobile", at(3, 21))]
    months = jobs.Inputs(spark, "").months
    rows = price_changes.profit_change_bridge(staged(spark, calls), *terms, months).collect()
    assert {tuple(r) for r in rows} == {
        ("A", "2026-02", D("0.04"), D("0.10"), D("0.00"), D("0.14")),
        ("A", "2026-03", D("0.04"), D("0.50"), D("-0.12"), D("0.42")),
    }


def test_price_response_recovers_a_planted_one(spark):
    """Accounts that call half as long at twice the price have a response of -1."""
    days = [dt.date(2026, 1, 1), dt.date(2026, 2, 1)]
    client = [(a, "US", D("0.1") * a * (1 + i), D("0.1"), day) for a in range(1, 5) for i, day in enumerate(days)]
    carrier = [(a, "Vendor 2", "US", "DID", D("0.001"), D("0.001"), days[0]) for a in range(1, 5)]
    calls = [("A", a, 1200 // m, "Mobile", at(m, d)) for a in range(1, 5) for m in (1, 2) for d in (3, 4)]
    # One account's price triples while its calls shrink to a third.
    client += [(5, "US", D("0.1"), D("0.1"), days[0]), (5, "US", D("0.3"), D("0.1"), days[1])]
    carrier.append((5, "Vendor 2", "US", "DID", D("0.001"), D("0.001"), days[0]))
    calls += [("A", 5, seconds, "Mobile", at(m, 3)) for m, seconds in ((1, 1800), (2, 600))]
    histories = (
        spark.createDataFrame(client, schemas.CLIENT_RATE_HISTORY),
        spark.createDataFrame(carrier, schemas.CARRIER_RATE_HISTORY),
        spark.createDataFrame(VENDOR_RULES, schemas.VENDOR_RULES),
    )
    ledger = price_changes.priced_at_start(staged(spark, calls), *histories)
    (row,) = price_changes.price_response(ledger).collect()
    assert row.price_changes == 5
    assert row.price_response == pytest.approx(-1)
    scenario = spark.createDataFrame([("double", D("1"), D("1"), D("0"), D("0"))], schemas.RATE_SCENARIOS)
    (case,) = price_changes.price_response_forecast(ledger, scenario).collect()
    assert case.planned_billing == 2 * case.total_billing


def carried(spark, rows):
    schema = "vendor string, call_start timestamp, duration_seconds long, billed_seconds long, carrier_rate decimal(12,6), carried_cost decimal(38,6), ledger_cost decimal(38,6)"
    return spark.createDataFrame([(v, s, d, d, D("0.01"), D("0.01") * d, D("0.01") * d if ok else None) for v, s, d, ok in rows], schema)


def test_invoice_check_keeps_one_sided_months_and_credit_notes(spark):
    calls = carried(spark, [("Vendor 2", at(1, 5), 100, True), ("Vendor 2", at(1, 6), 50, False), ("Vendor 1", at(2, 1), 10, True)])
    invoices = [
        (1, "Vendor 2", "2026-01", 200, D("2.00")),
        (2, "Vendor 2", "2026-01", None, D("-0.20")),
        (3, None, "2026-01", 5, D("0.05")),
        (4, None, "2026-01", None, None),
        (5, "Vendor 9", None, 7, D("0.07")),
    ]
    check = carriers.carrier_invoice_check(calls, spark.createDataFrame(invoices, schemas.CARRIER_INVOICES))
    assert {tuple(r) for r in check.collect()} == {
        ("Vendor 2", "2026-01", 2, 200, 150, 50, D("1.80"), D("1.00"), D("1.50"), D("0.30")),
        ("Vendor 1", "2026-02", 0, 0, 10, -10, D("0"), D("0.10"), D("0.10"), D("-0.10")),
        (None, "2026-01", 2, 5, 0, 5, D("0.05"), D("0"), D("0"), D("0.05")),
        ("Vendor 9", None, 1, 7, 0, 7, D("0.07"), D("0"), D("0"), D("0.07")),
    }


def test_dispute_names_the_repeated_invoice_and_the_coarser_rule(spark):
    """Vendor 2 agreed to bill seconds, but billed whole minutes and sent one invoice twice."""
    calls = carried(spark, [("Vendor 2", at(1, 5), 61, True), ("Vendor 2", at(1, 6), 59, True)])
    invoices = [(1, "Vendor 2", "2026-01", 120, D("1.20")), (2, "Vendor 2", "2026-01", 60, D("0.65")), (3, "Vendor 2", "2026-01", 60, D("0.65"))]
    rules = spark.createDataFrame(VENDOR_RULES, schemas.VENDOR_RULES)
    (row,) = carriers.carrier_dispute_file(calls, spark.createDataFrame(invoices, schemas.CARRIER_INVOICES), rules).collect()
    assert tuple(row) == ("Vendor 2", "2026-01", D("1.30"), D("0.65"), None, 60, "up", D("0.60"), D("0.05"))


def test_peak_channels(spark):
    calls = [
        ("Vendor 1", at(1, 1, 23, 59, 50), 20),  # still in progress on the next day
        ("Vendor 1", at(1, 2), 10),
        ("Vendor 1", at(1, 2, 0, 0, 10), 5),  # the two before it end as it starts
        ("Vendor 1", at(1, 2, 5), 600),
        ("Vendor 1", at(1, 2, 5), 600),
        ("Vendor 1", at(1, 2, 5), 0),
        ("Vendor 2", at(1, 2), -5),
    ]
    peaks = carriers.vendor_peak_channels(carried(spark, [(*c, True) for c in calls]))
    assert {(r.vendor, str(r.day), r.calls, r.peak_calls, r.peak_start.astimezone(UTC)) for r in peaks.collect()} == {
        ("Vendor 1", "2026-01-01", 1, 1, at(1, 1, 23, 59, 50)),
        ("Vendor 1", "2026-01-02", 4, 2, at(1, 2)),
    }


def test_channel_changes_are_not_gathered_by_instant(spark, capsys):
    """One call without a start, and calls that start together just as another ends."""
    calls = [
        ("Vendor 1", at(1, 5), 60),
        ("Vendor 1", at(1, 5, 0, 1), 60),
        ("Vendor 1", at(1, 5, 0, 1), 60),
        ("Vendor 1", at(1, 5, 0, 1), 30),
        ("Vendor 1", at(1, 5, 0, 1, 30), 5),
        ("Vendor 1", None, 60),
    ]
    peaks = carriers.vendor_peak_channels(carried(spark, [(*c, True) for c in calls]))
    (row,) = peaks.collect()
    assert (row.vendor, str(row.day), row.calls, row.peak_calls) == ("Vendor 1", "2026-01-05", 5, 3)
    assert row.peak_start.astimezone(UTC) == at(1, 5, 0, 1)
    carriers.vendor_peak_channels(carried(spark, [("Vendor 1", at(1, 5), 60, True)])).explain()
    assert "Aggregate" not in capsys.readouterr().out.split("Window", 1)[1].split("Generate")[0]


def test_running_sums_go_on_over_segments(spark):
    rows = spark.range(300).select((F.col("id") % 2).alias("k"), F.floor(F.col("id") / 7).alias("part"), "id", F.lit(2).alias("v"))
    got = {r.id: r.total for r in running_sums(rows, ["k"], "part", ["id"], {"total": "v"}).collect()}
    assert got == {i: 2 * (i // 2 + 1) for i in range(300)}


def test_statement_lines_and_balance(spark):
    rows = [
        ("A", 2, 60, None, at(1, 1, 5), 1, D("0.5"), "ok"),
        ("A", 1, 60, "Mobile", at(1, 1, 5), 1, None, "ok"),
        ("A", 1, 60, "Mobile", at(1, 1, 4), 1, D("0.25"), "ok"),
        ("A", 1, 60, "Mobile", at(1, 1, 4), 1, D("0.25"), "ok"),
        ("A", 1, None, "Mobile", at(1, 1, 4), 1, None, "no_duration"),
    ]
    schema = "customer string, account_id long, duration_seconds long, called_from string, call_start timestamp, client_minutes long, revenue decimal(38,6), status string"
    lines = statements.client_statements(spark.createDataFrame(rows, schema)).orderBy("line_no").collect()
    assert [(r.line_no, r.account_id, r.balance) for r in lines] == [(1, 1, D("0.25")), (2, 1, D("0.5")), (3, 1, D("0.5")), (4, 2, D("1"))]


def test_report_files_in_name_order_read_in_line_order(spark, tmp_path):
    names = [None, "", "A", "a", "é", *[f"n{i:04}" for i in range(500)]]
    report = spark.createDataFrame([(n, D("1")) for n in names], "customer string, total_billing decimal(38,2)").repartition(7)
    book = write_in_order(book_lines({"billing": report}), f"{tmp_path}/sorted", f"{tmp_path}/book")
    expected = sorted(names, key=lambda n: (n is not None, (n or "").encode()))
    assert [r.key_1 for r in book.orderBy("line_no").collect()] == expected
    assert {r.line_no for r in book.collect()} == set(range(1, len(names) + 1))
    files = sorted(str(p) for p in (tmp_path / "book" / "report=billing").glob("*.parquet"))
    assert [r.key_1 for f in files for r in spark.read.parquet(f).collect()] == expected


def test_a_stopped_release_leaves_the_last_one_readable(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(ValueError):
        releases.released_table(spark, root, "a")
    first = releases.new_release(spark, root)
    first.write("a", spark.range(1))
    first.write("b", spark.range(1))
    first.publish()
    stopped = releases.new_release(spark, root)
    stopped.write("a", spark.range(2))  # stops before "b"
    assert [releases.released_table(spark, root, t).count() for t in "ab"] == [1, 1]
    again = releases.new_release(spark, root)
    again.write("a", spark.range(3))
    again.write("b", spark.range(3))
    again.publish()
    assert [releases.released_table(spark, root, t).count() for t in "ab"] == [3, 3]


def test_quarter_close_reads_the_priced_calls_once(spark, tmp_path):
    """Repeated, unnamed and unbillable calls; the control totals come from the sums behind the other tables."""
    calls = [
        ("Jan", "A", "US", "Vendor 2", "DID", at(1, 5), 60, D("0.105"), D("0.06"), "ok"),
        ("Jan", "A", "US", "Vendor 2", "DID", at(1, 5), 60, D("0.105"), D("0.06"), "ok"),
        ("Jan", "", None, "Vendor 2", None, None, None, None, None, "ok"),
        ("Jan", "A", None, None, None, at(1, 5), None, None, None, "no_client_rate"),
        ("Jan", "B", "US", None, None, at(1, 6), 9, None, None, "no_client_rate"),
        ("Feb", "A", "US", "Vendor 2", "DID", at(1, 31), 30, D("0.2"), D("0.03"), "ok"),
    ]
    schema = "period string, customer string, country string, vendor string, number_type string, call_start timestamp, billed_seconds long, revenue decimal(38,6), cost decimal(38,6), status string"
    invoices = spark.createDataFrame([(1, "Vendor 2", "2026-01", 200, D("2.00"))], schemas.CARRIER_INVOICES)
    release = releases.new_release(spark, str(tmp_path))
    totals = quarter.close_quarter(release, spark.createDataFrame(calls, schema), invoices, ["Jan", "Feb", "March"])
    assert {tuple(r) for r in totals.collect()} == {
        ("Jan", "ok", 3, D("0.21"), D("0.12")),
        ("Jan", "no_client_rate", 2, D("0"), D("0")),
        ("Feb", "ok", 1, D("0.20"), D("0.03")),
    }
    assert not [f for f in totals.inputFiles() if "/priced_calls/" in f]

    def published(table):
        return releases.released_table(spark, str(tmp_path), table).collect()

    assert len(published("priced_calls")) == len(calls)
    assert {tuple(r) for r in published("client_invoices")} == {("A", "2026-01", 3, D("0.41")), ("", None, 1, None)}
    assert {(r.vendor, r.call_month, r.carried_seconds, r.carried_cost) for r in published("carrier_check")} == {
        ("Vendor 2", "2026-01", 150, D("0.15")),
        ("Vendor 2", None, 0, D("0")),
    }
    assert {(r.customer, r.country, r.number_type, r.calls) for r in published("margins")} == {("A", "US", "DID", 3), ("", None, None, 1)}


def test_a_late_negative_call_withdraws_a_spend_alert(spark, tmp_path, monkeypatch):
    # The February file brings a call that started before the alert's day.
    monkeypatch.setitem(worked_example.FIRST_CALL, "calls_feb", at(1, 9))
    calls = {
        "calls_jan": [("Acme", 1, 60 * 220, "Mobile"), ("Bolt", 1, 60 * 300, "Mobile")],
        "calls_feb": [("Acme", 1, -60 * 60, "Mobile")],
        "calls_mar": [],
    }
    write_tables(spark, str(tmp_path), calls=calls)
    assert {(r.customer, r.threshold, r.billing_at_alert) for r in jobs.spend_threshold_alerts(spark, str(tmp_path)).collect()} == {
        ("Bolt", 100, D("150.00"))
    }
