"""Alerts for run stages that stop reporting before they have finished, kept up to date from a stream of polls.

A stage is silent when its latest status says that it runs, and no poll
follows for twice the usual interval.  Polls may arrive late and in any order,
and a late one can end a silence in time, so an alert isn't final when it is
first raised.  Each micro-batch therefore stores its polls and works out anew
the silences of just those stages that it concerns.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.operators.delivery_table import DeliveryTable
from featurelake.operators.runs import latest_state_candidates
from featurelake.streaming.jobs import run_until_caught_up

#: Twice the polling interval of each stage, in seconds.
SILENCE_LIMITS = {"etl": 360, "train": 600}
OTHER_LIMIT = 120

STAGE = ("run_id", "stage")
SILENCE = "silent_since timestamp, alert_at timestamp, resumed_at timestamp"


def poll_table(spark: SparkSession, root: str) -> DeliveryTable:
    """The strongest state (0: running) at each poll time of a stage."""
    return DeliveryTable(spark, os.path.join(root, "polls"), "run_id string, stage string, ts timestamp, rank int",
                         (*STAGE, "ts"), ("rank",))


def silence_table(spark: SparkSession, root: str) -> DeliveryTable:
    """Each stage's silences as of the last micro-batch that concerned it."""
    columns = SILENCE.replace(" timestamp", ": timestamp")
    return DeliveryTable(spark, os.path.join(root, "silences"),
                         f"run_id string, stage string, batch long, latest timestamp, silences array<struct<{columns}>>",
                         STAGE, ("batch",))


def _limit(limits: Mapping[str, int], other: int) -> Column:
    seconds = F.lit(other)
    for name, limit in limits.items():
        seconds = F.when(F.col("stage") == name, F.lit(limit)).otherwise(seconds)
    return F.make_dt_interval(secs=seconds)


def stage_silences(polls: DataFrame, limits: Mapping[str, int] = SILENCE_LIMITS, other: int = OTHER_LIMIT) -> DataFrame:
    """Per stage: its latest poll time and its silences, one after the last poll included."""
    following = F.lead("ts").over(Window.partitionBy(*STAGE).orderBy("ts"))
    alert = F.col("ts") + _limit(limits, other)
    found = polls.withColumn("resumed_at", following).withColumn("alert_at", alert)
    silent = (F.col("rank") == 0) & (F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("alert_at")))
    return found.groupBy(*STAGE).agg(F.max("ts").alias("latest"), F.sort_array(F.collect_list(F.when(silent, F.struct(
        F.col("ts").alias("silent_since"), "alert_at", "resumed_at")))).alias("silences"))


def update_alerts(spark: SparkSession, polls: DataFrame, root: str, checkpoint: str) -> None:
    """Bring the alerts below ``root`` up to date with a stream of status polls; a repeated batch changes nothing."""
    stored, silences = poll_table(spark, root), silence_table(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        name = F.lit(f"{batch_id:012d}")
        states = latest_state_candidates(batch).select(*STAGE, "w.ts", "w.rank")
        stored.merge(states, name)
        concerned = stored.read().join(states.select(*STAGE).distinct(), list(STAGE), "left_semi")
        silences.merge(stage_silences(concerned).withColumn("batch", F.lit(batch_id)), name)

    query = (polls.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per silence whose limit had passed when the latest poll of any stage came."""
    stages = silence_table(spark, root).read()
    latest = stages.agg(F.max("latest")).first()[0]
    return stages.select(*STAGE, F.inline("silences")).where(F.col("alert_at") < F.lit(latest))
