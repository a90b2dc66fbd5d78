"""A model table: names bound to saved model locations.

Models are saved with MLlib's own writer (``PipelineModel.save``), and a
Parquet table holds one row per name.  Registering a name again replaces its
row; a later job loads the model by name and scores with identical results.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

MODEL_TABLE_SCHEMA = "name string, location string, registered_at timestamp"


def save_model(model: PipelineModel, root: str, name: str) -> str:
    """Save ``model`` under a fresh folder below ``root``; returns the location."""
    location = os.path.join(root, "models", name, uuid.uuid4().hex[:12])
    model.write().overwrite().save(location)
    return location


def read_model_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current model table: the latest registration of each name (empty when there is none)."""
    try:
        log = spark.read.option("basePath", table_path).parquet(os.path.join(table_path, "entry=*"))
    except AnalysisException:
        return spark.createDataFrame([], MODEL_TABLE_SCHEMA)
    return log.select("name", "location", "registered_at")


def register_model(spark: SparkSession, table_path: str, name: str, location: str) -> None:
    """Insert or replace the row of ``name``.

    Each name has a folder of its own in the table, which is overwritten, so
    the other rows are never touched.
    """
    row = spark.createDataFrame([(name, location)], "name string, location string")
    folder = os.path.join(table_path, f"entry={name.encode().hex()}")
    row.withColumn("registered_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(folder)


def load_model(spark: SparkSession, table_path: str, name: str) -> PipelineModel:
    """Load the model registered under ``name``."""
    rows = read_model_table(spark, table_path).where(F.col("name") == name).select("location").take(2)
    if len(rows) != 1:
        raise KeyError(f"model {name!r} is not registered")
    return PipelineModel.load(rows[0]["location"])
