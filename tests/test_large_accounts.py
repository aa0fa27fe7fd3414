"""Calls meet their prices without being sorted: one account may hold a tenth of all calls."""

from __future__ import annotations

import pytest

from tollbook import jobs
from tollbook.plans import reports, statements
from tollbook.plans.summaries import call_summary


@pytest.mark.parametrize(
    "job",
    [
        "unrated_traffic",
        "rate_card_history",
        "client_month_over_month",
        "client_revenue_forecast",
    ],
)
def test_calls_are_not_sorted_by_account(spark, data_root, job, capsys):
    getattr(jobs, job)(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_calls_of_one_month_are_not_sorted_by_account(spark, data_root, capsys):
    call_summary(jobs._rate_month(jobs.Inputs(spark, f"{data_root}/sf0.001"), "Jan")).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_call_groups_are_not_grouped_again_for_their_cost(spark, data_root, tmp_path, capsys):
    inputs = jobs.Inputs(spark, f"{data_root}/sf0.001")
    groups = inputs.call_groups(f"{tmp_path}/groups")
    reports.vendor_cost_groups(groups, inputs.carrier_rates()).explain()
    assert "Aggregate" not in capsys.readouterr().out.split("ShuffledHashJoin")[0]


def test_reports_of_a_run_share_their_subtotals(spark, data_root, tmp_path):
    inputs = jobs.Inputs(spark, f"{data_root}/sf0.001")
    built = inputs.legacy_reports(inputs.call_groups(f"{tmp_path}/groups"), str(tmp_path))
    assert len(built) == 6
    for report in built.values():
        assert not [path for path in report.inputFiles() if "/groups/" in path]


def test_only_long_statements_are_cut_into_hours(spark, data_root):
    inputs = jobs.Inputs(spark, f"{data_root}/sf0.001")
    by_length = [
        sorted(map(str, statements.client_statements(inputs.staged(), inputs.ledger, n).collect())) for n in (0, 20, 10**6)
    ]
    assert by_length[0] == by_length[1] == by_length[2]


def test_summed_calls_are_not_sorted(spark, data_root, capsys):
    inputs = jobs.Inputs(spark, f"{data_root}/sf0.001")
    call_summary(inputs.ledger().localCheckpoint()).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan
    assert "Sort" not in plan
