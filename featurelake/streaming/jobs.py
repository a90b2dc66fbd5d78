"""Structured Streaming jobs: incremental lake loads, stream scoring, live run states and log metrics.

Every job runs with ``trigger(availableNow=True)``: it processes whatever has
arrived since the last run and stops, so a scheduler can call it repeatedly.
Progress lives in the checkpoint folder, so a stopped or failed run resumes
where it left off; the file sinks and the per-batch writes below are
idempotent on replay, so no input row is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.operators.features import BAR_COLUMNS
from featurelake.operators.runs import extract_log_metrics, latest_state_candidates, reduce_states, state_rows
from featurelake.sources.csv import read_csv_by_header
from featurelake.sources.libsvm import parse_libsvm


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# By default a stream skips a file dated over a week before the newest one it has seen, without an error.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream over a Parquet table, oldest files first: a folder of part files or a single file."""
    reader = spark.readStream.schema(schema).options(**ANY_FILE_AGE)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(location).isFile():
        # a file stream watches folders, so the folder around the file is filtered by its name
        return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())
    return reader.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).parquet(path)


def ingest_bar_files(spark: SparkSession, src: str, lake_table: str, checkpoint: str,
                     max_files_per_batch: int | None = None) -> None:
    """Append every bar CSV file that arrived below ``src`` since the last run to ``lake_table``.

    Files are taken oldest first, each exactly once (the stream's checkpoint
    records the files it has committed).  Files are read as in a batch load
    (:func:`scan_csv_by_header`): columns go by each header's names, and a
    header that does not name the declared columns fails the run.
    """
    reader = spark.readStream.option("pathGlobFilter", "*.csv").options(**ANY_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    out = read_csv_by_header(reader, src, BAR_COLUMNS).select("source_file", *BAR_COLUMNS)
    query = (out.writeStream.format("parquet").option("path", lake_table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def score_specimen_stream(spark: SparkSession, stream: DataFrame, model: PipelineModel, out_path: str,
                          quarantine_path: str, checkpoint: str) -> None:
    """Score arriving specimen lines with a saved model; invalid lines go to a quarantine table.

    Scoring is a stateless ``transform`` of each micro-batch, so every row's
    prediction equals batch scoring with the same model.
    """
    parsed = parse_libsvm(stream, "line", 8)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where("valid").select("specimen_id", "label", "features")
        scored = model.transform(good).select("specimen_id", "label", "prediction")
        # One folder per micro-batch, replaced on replay: exactly-once output.
        scored.write.mode("overwrite").parquet(os.path.join(out_path, f"batch={batch_id}"))
        batch.where(~F.col("valid")).select("specimen_id", "line").write.mode("overwrite").parquet(
            os.path.join(quarantine_path, f"batch={batch_id}"))
        batch.unpersist()

    query = (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def update_run_states(spark: SparkSession, polls: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the latest state of every run stage up to date from a stream of status polls.

    A streaming aggregation keeps, per stage, the greatest (ts, state rank,
    ...) poll seen so far in its state store; each micro-batch merges the
    stages it changed into the table and writes that as a new version, so a
    replayed batch changes nothing.  Late polls older than a stage's latest
    never win.
    """
    best = reduce_states(latest_state_candidates(polls))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            before = batch.sparkSession.read.parquet(os.path.join(table_path, f"version={batch_id - 1}"))
            batch = reduce_states(before.unionByName(batch))
        batch.write.mode("overwrite").parquet(os.path.join(table_path, f"version={batch_id}"))

    query = (best.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def current_run_states(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of the current-state table: one row per run stage."""
    versions = spark.read.parquet(table_path)
    newest = versions.agg(F.max("version")).first()[0]
    return state_rows(versions.where(F.col("version") == newest).drop("version"))


def append_log_metrics(spark: SparkSession, logs: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append every metric match of newly arrived log lines to ``out_path`` exactly once."""
    metrics = extract_log_metrics(logs)
    query = (metrics.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
