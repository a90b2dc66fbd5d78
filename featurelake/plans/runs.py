"""Jobs over run status polls, training logs, metric series and tuning trials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.runs import (best_trial, extract_log_metrics, latest_run_state, metric_history,
                                        metric_summary, run_leaderboard, stage_durations, trial_status_counts)
from featurelake.tables import read_table


def run_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current Running / Failed / Succeeded state of every run stage."""
    return latest_run_state(read_table(spark, tables_dir, "run_polls"))


def log_metric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loss, accuracy and validation-rmse value written in the training logs."""
    return extract_log_metrics(read_table(spark, tables_dir, "run_logs"))


def busiest_run(metrics: DataFrame) -> str | None:
    """The run with the most metric rows (ties to the smallest id): one row reaches the driver."""
    top = metrics.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "run_id").first()
    return None if top is None else top["run_id"]


def metric_history_job(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                       names: Sequence[str] | None = None) -> DataFrame:
    """The metric series of one run (by default the busiest run and all of its metrics)."""
    metrics = read_table(spark, tables_dir, "run_metrics")
    return metric_history(metrics, run_id or busiest_run(metrics), names)


def trial_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_status_counts(read_table(spark, tables_dir, "trials"))


def best_trial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_trial(read_table(spark, tables_dir, "trials"))


def stage_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each run stage has been polled, with its current state."""
    return stage_durations(read_table(spark, tables_dir, "run_polls"))


def metric_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last, least and greatest value of every run's metric series, to compare runs at a glance."""
    return metric_summary(read_table(spark, tables_dir, "run_metrics"))


def run_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training runs ranked by their last logged accuracy, to choose the run to deploy."""
    return run_leaderboard(read_table(spark, tables_dir, "run_logs"))
