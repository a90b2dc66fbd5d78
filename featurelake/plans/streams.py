"""Streaming jobs over the input tables, run to completion and read back.

Each job treats a table's Parquet file(s) as a stream source, runs the
stream until it has caught up, runs it once more from the same checkpoint
(a restart that must add nothing) and returns the sink's contents.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from featurelake.models.registry import save_model
from featurelake.models.training import array_to_vector_stage, fit_pipeline, linear_regressor
from featurelake.session import scratch_path
from featurelake.sources.libsvm import valid_specimens
from featurelake.streaming.alerts import current_alerts, update_alerts
from featurelake.streaming.jobs import (append_log_metrics, current_run_states, score_specimen_stream, table_stream,
                                        update_run_states)
from featurelake.tables import read_table


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return table_stream(spark, os.path.join(tables_dir, f"{name}.parquet"), read_table(spark, tables_dir, name).schema)


def stream_scoring_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Score specimens arriving as a stream with a saved regression model."""
    root = root or scratch_path(spark, "stream-scoring")
    model = fit_pipeline(valid_specimens(read_table(spark, tables_dir, "specimens")), array_to_vector_stage(),
                         linear_regressor("label"))
    location = save_model(model, root, "ring-linear")
    loaded = PipelineModel.load(location)
    out, quarantine, checkpoint = (os.path.join(root, p) for p in ("scored", "quarantine", "checkpoint"))
    for _ in range(2):
        stream = _stream(spark, tables_dir, "specimens")
        score_specimen_stream(spark, stream, loaded, out, quarantine, checkpoint)
    return spark.read.parquet(out).select("specimen_id", "label", "prediction")


def run_state_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current run-stage states maintained from a stream of status polls."""
    root = root or scratch_path(spark, "run-state-stream")
    table, checkpoint = os.path.join(root, "run_states"), os.path.join(root, "checkpoint")
    for _ in range(2):
        polls = _stream(spark, tables_dir, "run_polls")
        update_run_states(spark, polls, table, checkpoint)
    return current_run_states(spark, table)


def log_metric_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Metric matches of training logs appended as the log lines arrive."""
    root = root or scratch_path(spark, "log-metric-stream")
    out, checkpoint = os.path.join(root, "metrics"), os.path.join(root, "checkpoint")
    for _ in range(2):
        logs = _stream(spark, tables_dir, "run_logs")
        append_log_metrics(spark, logs, out, checkpoint)
    return spark.read.parquet(out).select("run_id", "ts", "metric", "value")


def stalled_stage_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run stages that stopped reporting before they had finished, from a stream of status polls."""
    root = root or scratch_path(spark, "stalled-stages")
    for _ in range(2):
        update_alerts(spark, _stream(spark, tables_dir, "run_polls"), root, os.path.join(root, "checkpoint"))
    return current_alerts(spark, root)
