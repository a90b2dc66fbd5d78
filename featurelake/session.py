"""Spark session settings shared by every job of the library.

The settings matter for correctness as well as speed:

* the session time zone is UTC, so timestamps read and written by the jobs do
  not depend on the machine that runs them;
* ANSI mode stays on, so the jobs use ``try_cast`` / ``try_divide`` where bad
  input must become NULL instead of failing;
* adaptive execution is on: it coalesces small shuffle partitions, splits
  skewed join partitions, and turns a sort-merge join into a broadcast join
  only after the runtime size of the small side has been measured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ADAPTIVE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "featurelake") -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in ADAPTIVE_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Jobs that cut lineage or stage intermediate tables write below this folder,
    never to a machine-local temporary folder.  The setting must be present:
    on a cluster it names storage every executor can reach.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a private
        # temporary folder is shared by its only executor.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurelake-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared folder for one run's intermediate output."""
    return os.path.join(shared_dir(spark), "featurelake-scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def stage(df, name: str):
    """Write ``df`` below the shared folder and return it read back.

    Cuts the lineage before a job makes several passes over an expensive
    input (parsing, de-duplication): later passes read compact Parquet
    instead of recomputing, and a lost executor recomputes nothing upstream.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
