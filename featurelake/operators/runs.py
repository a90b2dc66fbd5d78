"""Reports over training-run logs: stage states, log metrics, metric series and trials."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions.parsing import parse_decimal
from featurelake.operators.ranking import ordinal_rank
from featurelake.session import stage

# Raw statuses (compared upper-cased and trimmed) that end a stage, per stage.
# Any other status is Running.
STAGE_STATUS = {
    "etl": {"FAILED": "Failed", "STOPPED": "Failed", "SUCCEEDED": "Succeeded"},
    "train": {"FAILED": "Failed", "STOPPED": "Failed", "SUCCEEDED": "Succeeded", "COMPLETED": "Succeeded"},
    "deploy": {"FAILED": "Failed", "OUTOFSERVICE": "Failed", "INSERVICE": "Succeeded"},
}
# Among polls with the same latest time, the stronger state decides.
STATE_RANK = {"Running": 0, "Succeeded": 1, "Failed": 2}


def map_status(stage: str | Column, raw_status: str | Column,
               mapping: Mapping[str, Mapping[str, str]] = STAGE_STATUS) -> Column:
    """Running, Failed or Succeeded for a stage's raw status (case and surrounding blanks ignored)."""
    st = F.col(stage) if isinstance(stage, str) else stage
    raw = F.upper(F.regexp_replace(F.col(raw_status) if isinstance(raw_status, str) else raw_status,
                                   r"^\s+|\s+\z", ""))
    expr = F.lit("Running")
    for stage_name, statuses in mapping.items():
        for status, state in statuses.items():
            expr = F.when((st == stage_name) & (raw == status), F.lit(state)).otherwise(expr)
    return expr


def _state_rank(state: Column) -> Column:
    expr = F.lit(0)
    for name, rank in STATE_RANK.items():
        expr = F.when(state == name, F.lit(rank)).otherwise(expr)
    return expr


def latest_state_candidates(polls: DataFrame) -> DataFrame:
    """Per poll: the key columns and a comparable ``w`` struct; the greatest ``w`` per stage decides."""
    state = map_status("stage", "raw_status")
    return polls.select(
        "run_id", "stage",
        F.struct(F.col("ts"), _state_rank(state).alias("rank"), state.alias("state"), F.col("raw_status"),
                 F.coalesce(F.col("error"), F.lit("")).alias("error")).alias("w"))


def reduce_states(candidates: DataFrame) -> DataFrame:
    """The deciding poll per (run_id, stage): latest ts, then Failed over Succeeded over Running.

    A maximum is associative, so partial results (per partition, per
    micro-batch) merge into the same answer as one pass over everything.
    """
    best = candidates.groupBy("run_id", "stage").agg(F.max("w").alias("w"))
    return best


def state_rows(best: DataFrame) -> DataFrame:
    return best.select("run_id", "stage", "w.state", "w.raw_status", "w.ts", "w.error")


def latest_run_state(polls: DataFrame) -> DataFrame:
    """Each run stage's current state from its latest poll."""
    return state_rows(reduce_states(latest_state_candidates(polls)))


# Numbers as written in logs: optional sign, fraction and exponent.  The
# look-ahead refuses a match cut from a longer token such as a version or a
# decimal comma, but lets a sentence end after the number.
LOG_NUMBER = r"([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)(?!\.?\d|,\d)"

# Default metric definitions: name -> text that precedes the number.
DEFAULT_METRICS = {
    "loss": "loss = ",
    "accuracy": "accuracy = ",
    "validation_rmse": "validation-rmse:",
}


def metric_pattern(prefix: str) -> str:
    """A pattern matching ``prefix`` literally, then a log number (group 1)."""
    return re.escape(prefix).replace("\\ ", " ") + LOG_NUMBER


def extract_log_metrics(logs: DataFrame, definitions: Mapping[str, str] | None = None,
                        line: str = "line", keep: Sequence[str] = ("run_id", "ts")) -> DataFrame:
    """One row per metric match in each log line: ``*keep, metric, value``.

    ``definitions`` maps a metric name to a Java regular expression whose
    first group is the number; by default the three metrics of
    ``DEFAULT_METRICS`` are matched case-sensitively.
    """
    patterns = definitions or {name: metric_pattern(prefix) for name, prefix in DEFAULT_METRICS.items()}
    def tagged(name: str):
        return lambda m: F.struct(F.lit(name).alias("metric"), m.try_cast("double").alias("value"))

    found = F.concat(*[F.transform(F.regexp_extract_all(F.col(line), F.lit(p), 1), tagged(name))
                       for name, p in patterns.items()])
    return logs.select(*keep, F.explode(found).alias("m")).select(*keep, "m.metric", "m.value")


def metric_history(metrics: DataFrame, run_id: str, names: Sequence[str] | None = None) -> DataFrame:
    """Chosen metrics of one run (all without ``names``) in time order, with a 1-based position per metric."""
    rows = metrics.where(F.col("run_id") == run_id)
    if names is not None:
        rows = rows.where(F.col("metric").isin(list(names)))
    ranked = ordinal_rank(rows, F.struct("ts", "step", "value"), ["metric"], rank_col="position")
    return ranked.select("metric", "ts", "step", "value", "position")


def metric_summary(metrics: DataFrame) -> DataFrame:
    """Per run and metric: first, last, least and greatest valid value and the step of the least value.

    NULL and NaN values are not valid; a run and metric with no valid value keeps its row with NULL summaries.
    First and last order by (ts, step, value), so repeated and out-of-order rows give one stable answer; the least
    value takes its smallest step. Every aggregate is a min or max, so Spark combines them on the map side and
    only one small row per run, metric and partition crosses the shuffle, however many rows a hot run writes.
    """
    valid = F.col("value").isNotNull() & ~F.isnan("value")
    point = F.when(valid, F.struct("ts", "step", "value"))
    agg = metrics.groupBy("run_id", "metric").agg(
        F.count(F.when(valid, F.lit(1))).alias("valid_points"),
        F.min(point).alias("_first"),
        F.max(point).alias("_last"),
        F.min(F.when(valid, F.struct("value", "step"))).alias("_least"),
        F.max(F.when(valid, F.col("value"))).alias("max_value"))
    return agg.select(
        "run_id", "metric", "valid_points",
        F.col("_first.ts").alias("first_ts"), F.col("_first.value").alias("first_value"),
        F.col("_last.ts").alias("last_ts"), F.col("_last.value").alias("last_value"),
        F.col("_least.value").alias("min_value"), F.col("_least.step").alias("min_step"), "max_value")


# Trial statuses counted by the search report.
TRIAL_STATUSES = {"completed": "Completed", "failed": "Failed", "stopped": "Stopped", "in_progress": "InProgress"}


def trial_status_counts(trials: DataFrame) -> DataFrame:
    """Trials per status in each search, and whether the search has finished (none in progress)."""
    return trials.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("trials"),
        *[F.count_if(F.col("status") == s).alias(name) for name, s in TRIAL_STATUSES.items()],
    ).withColumn("finished", F.col("in_progress") == 0)


def best_trial(trials: DataFrame, param: str = "learning_rate", maximize: bool = False) -> DataFrame:
    """Best completed trial per search: least objective (greatest to ``maximize``), ties to the lower trial_id."""
    counting = trials.where((F.col("status") == "Completed") & F.col("objective").isNotNull()
                            & ~F.isnan("objective"))
    loss = -F.col("objective") if maximize else F.col("objective")
    best = counting.groupBy("search_id").agg(
        F.min_by(F.struct("objective", "trial_id", "params", "model_path"), F.struct(loss, "trial_id")).alias("b"))
    return best.select(
        "search_id", "b.trial_id", "b.objective",
        parse_decimal(F.element_at(F.col("b.params"), F.lit(param))).alias(param),
        "b.params", "b.model_path")


def stage_durations(polls: DataFrame) -> DataFrame:
    """Per run and stage: first and last poll time, the span in seconds, poll count and current state."""
    spans = polls.groupBy("run_id", "stage").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("polls"))
    spans = spans.withColumn("seconds", (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0))
    states = latest_run_state(polls).select("run_id", "stage", "state")
    return spans.join(states, ["run_id", "stage"]).select(
        "run_id", "stage", "first_ts", "last_ts", "seconds", "polls", "state")


def run_leaderboard(logs: DataFrame, objective: str = "accuracy", maximize: bool = True) -> DataFrame:
    """Runs ranked by the last value of ``objective`` in their logs, better first, ties by run_id.

    ``points`` counts the logged values, ``final`` is the one at the latest time (the better one if there are
    several) and ``best`` the best of all.  Runs that never logged the objective are listed without a rank.
    """
    sign = 1.0 if maximize else -1.0
    points = extract_log_metrics(logs).where(F.col("metric") == objective).select(
        "run_id", "ts", (F.col("value") * sign).alias("v"))
    runs = points.unionByName(logs.select("run_id").distinct(), allowMissingColumns=True).groupBy("run_id").agg(
        F.count("v").alias("points"), F.max(F.when(F.col("v").isNotNull(), F.struct("ts", "v")))["v"].alias("final"),
        F.max("v").alias("best"))
    runs = stage(runs, "run-points")
    ranked = ordinal_rank(runs.where("points > 0"), F.struct(-F.col("final"), "run_id"))
    return ranked.unionByName(runs.where("points = 0"), allowMissingColumns=True).select(
        "run_id", "points", (F.col("final") * sign).alias("final"), (F.col("best") * sign).alias("best"), "rank")
