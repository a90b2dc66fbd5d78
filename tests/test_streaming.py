"""Streaming jobs: arrival in waves, restarts and late data give the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from featurelake.operators.features import BAR_COLUMNS
from featurelake.operators.runs import extract_log_metrics, latest_run_state
from featurelake.plans.streams import log_metric_stream_job
from featurelake.streaming.jobs import (append_log_metrics, current_run_states, ingest_bar_files, table_stream,
                                        update_run_states)


def test_ingest_each_file_once(spark, tmp_dir):
    src, lake, ck = f"{tmp_dir}/src", f"{tmp_dir}/lake/bars", f"{tmp_dir}/ck"
    header = ",".join(BAR_COLUMNS)
    line = "S,I1,FUT,1,2,1,1,3,1,2020-01-01,08:00"
    for wave in range(3):
        os.makedirs(f"{src}/day{wave}", exist_ok=True)
        with open(f"{src}/day{wave}/f.csv", "w") as f:
            f.write(f"{header}\n{line}\n{line}\n")
        ingest_bar_files(spark, src, lake, ck)
    ingest_bar_files(spark, src, lake, ck)  # a restart with nothing new adds nothing
    rows = spark.read.parquet(lake).collect()
    assert len(rows) == 6
    assert sorted({r["source_file"] for r in rows}) == ["day0/f.csv", "day1/f.csv", "day2/f.csv"]


def test_run_state_stream_with_late_polls(spark, tmp_dir):
    schema = "run_id string, stage string, ts timestamp, raw_status string, error string"
    t = dt.datetime(2024, 1, 1)
    waves = [
        [("r1", "etl", t + dt.timedelta(minutes=5), "SUCCEEDED", None), ("r2", "train", t, "Training", None)],
        [("r1", "etl", t, "RUNNING", None), ("r2", "train", t + dt.timedelta(minutes=1), "FAILED", "oom")],
        [("r2", "train", t + dt.timedelta(seconds=30), "Completed", None)],
    ]
    src, changes, ck = f"{tmp_dir}/polls", f"{tmp_dir}/changes", f"{tmp_dir}/ck"
    all_rows = []
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{src}/wave={i}")
        all_rows += wave
        update_run_states(spark, table_stream(spark, src, spark.createDataFrame([], schema).schema), changes, ck)
    got = sorted(map(tuple, current_run_states(spark, changes).collect()))
    want = sorted(map(tuple, latest_run_state(spark.createDataFrame(all_rows, schema)).collect()))
    assert got == want and {r[2] for r in got} == {"Succeeded", "Failed"}


def test_log_metric_stream_exactly_once(spark, tmp_dir):
    schema = "run_id string, ts timestamp, line string"
    t = dt.datetime(2024, 1, 1)
    src, out, ck = f"{tmp_dir}/logs", f"{tmp_dir}/metrics", f"{tmp_dir}/ck"
    rows = []
    for i in range(3):
        wave = [("r", t, f"step {i}: loss = 0.{i}5, accuracy = 0.9"), ("r", t, "no metric here")]
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{src}/wave={i}")
        rows += wave
        append_log_metrics(spark, table_stream(spark, src, spark.createDataFrame([], schema).schema), out, ck)
    append_log_metrics(spark, table_stream(spark, src, spark.createDataFrame([], schema).schema), out, ck)
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, extract_log_metrics(spark.createDataFrame(rows, schema)).collect()))
    assert got == want and len(got) == 6


@pytest.mark.parametrize("folder", [True, False])
def test_log_stream_job_reads_folders_and_single_files(spark, sf001, tmp_dir, folder):
    logs = spark.read.parquet(f"{sf001}/run_logs.parquet")
    if folder:
        logs.repartition(3).write.parquet(f"{tmp_dir}/run_logs.parquet")
    got = log_metric_stream_job(spark, tmp_dir if folder else sf001, f"{tmp_dir}/out")
    assert got.count() == extract_log_metrics(logs).count() > 0


def test_a_number_may_end_a_sentence(spark):
    logs = spark.createDataFrame([("r", None, "loss = 0.25."), ("r", None, "loss = 1.2.3"), ("r", None, "loss = 1,5")],
                                 "run_id string, ts timestamp, line string")
    assert [r.value for r in extract_log_metrics(logs).collect()] == [0.25]
