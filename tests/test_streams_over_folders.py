"""Streams read tables that are folders of part files like single files."""

from __future__ import annotations

import glob
import os

import pytest

from tollbook import jobs
from tollbook.session import job_dir
from tollbook.streaming import jobs as stream_jobs

TABLES = ("calls_jan", "calls_feb", "calls_mar", "client_rates", "carrier_rates", "vendor_rules")


def test_streamed_ledger_over_folders_matches_the_batch_ledger(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for table in TABLES:
        spark.read.parquet(f"{source}/{table}.parquet").repartition(2).write.parquet(f"{tmp_path}/{table}.parquet")
    streamed = jobs.streaming_call_rating(spark, str(tmp_path))
    batch = jobs.call_ledger(spark, str(tmp_path))
    count = lambda ledger: {(r["period"], r["status"]): r["count"] for r in ledger.groupBy("period", "status").count().collect()}
    assert count(streamed) == count(batch)
    assert streamed.where("period is null").count() == 0


@pytest.mark.parametrize(
    "job",
    [
        "spend_threshold_alerts",
        "streaming_client_spend",
        "streaming_daily_margin",
        "streaming_hourly_vendor_cost",
        "streaming_call_rating",
    ],
)
def test_small_part_files_share_a_batch(spark, data_root, tmp_path, job):
    for table in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(4).write.parquet(f"{tmp_path}/{table}.parquet")
    streamed = getattr(jobs, job)(spark, str(tmp_path))
    assert len(glob.glob(job_dir(spark, job, str(tmp_path)) + "/checkpoint/commits/[0-9]*")) == 1
    whole = getattr(jobs, job)(spark, f"{data_root}/sf0.001")
    assert sorted(map(str, streamed.collect())) == sorted(map(str, whole.collect()))


def test_spend_alerts_do_not_depend_on_the_batches(spark, data_root, tmp_path, monkeypatch):
    one_batch = sorted(map(str, jobs.spend_threshold_alerts(spark, f"{data_root}/sf0.001").collect()))
    for table in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    call_stream = stream_jobs.call_stream
    monkeypatch.setattr(stream_jobs, "call_stream", lambda spark, folder, _: call_stream(spark, folder, 1))
    assert one_batch == sorted(map(str, jobs.spend_threshold_alerts(spark, str(tmp_path)).collect()))
    assert len(glob.glob(job_dir(spark, "spend_threshold_alerts", str(tmp_path)) + "/checkpoint/commits/[0-9]*")) == 3


@pytest.mark.parametrize("job", ["streaming_client_spend", "streaming_daily_margin", "streaming_hourly_vendor_cost"])
def test_totals_add_up_over_batches_without_state(spark, data_root, tmp_path, monkeypatch, job):
    one_batch = sorted(map(str, getattr(jobs, job)(spark, f"{data_root}/sf0.001").collect()))
    for table in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    call_stream = stream_jobs.call_stream
    monkeypatch.setattr(stream_jobs, "call_stream", lambda spark, folder, _: call_stream(spark, folder, 1))
    assert one_batch == sorted(map(str, getattr(jobs, job)(spark, str(tmp_path)).collect()))
    checkpoint = job_dir(spark, job, str(tmp_path)) + "/checkpoint"
    assert len(glob.glob(f"{checkpoint}/commits/[0-9]*")) == 3
    assert not os.path.exists(f"{checkpoint}/state")


def test_streamed_ledger_is_not_sorted_by_period(spark, data_root):
    source = f"{data_root}/sf0.001"
    jobs.streaming_call_rating(spark, source)
    ledger = job_dir(spark, "streaming_call_rating", source) + "/ledger"
    assert glob.glob(f"{ledger}/*/*.parquet")
    assert not glob.glob(f"{ledger}/**/period=*", recursive=True)
