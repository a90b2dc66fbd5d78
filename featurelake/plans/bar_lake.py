"""The bar ETL over delivered CSV files: raw lake copy, feature table, splits, catalog, models.

``src`` is a folder of delivered bar CSV files (any depth, one header per
file) and ``lake`` the lake's root folder.  The steps follow one another
and a failing step raises, so later steps (and model registration) never run
on a failed input.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.models.least_squares import product_sums
from featurelake.models.registry import register_model, save_model
from featurelake.models.training import columns_to_vector_stage, fit_pipeline, linear_regressor
from featurelake.operators.features import BAR_COLUMNS, FEATURE_COLUMNS, bar_features
from featurelake.operators.splits import SPLIT_NAMES, split_weighted
from featurelake.sources.catalog import register_lake_tables
from featurelake.sources.csv import (cast_to_types, export_csv, infer_column_types, scan_csv_by_header,
                                     write_if_nonempty)

TRAINING_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in ("numberofcontracts", "numberoftrades") else T.DoubleType())
    for c in FEATURE_COLUMNS
])
RESULT_COLUMNS = ["file_path", "line_no", "split", *FEATURE_COLUMNS]


def scan_bar_files(spark: SparkSession, src: str) -> DataFrame:
    """Every data line of the delivered files: ``source_file, line_no`` and the 11 text columns."""
    return scan_csv_by_header(spark, src, BAR_COLUMNS)


def csv_header_scan(spark: SparkSession, src: str) -> DataFrame:
    return scan_bar_files(spark, src).select("source_file", *BAR_COLUMNS)


def csv_inferred_types(spark: SparkSession, src: str) -> DataFrame:
    """The inferred type and NULL count of each bar column."""
    return infer_column_types(scan_bar_files(spark, src), BAR_COLUMNS)


def csv_inferred_table(spark: SparkSession, src: str) -> DataFrame:
    """The bar lines with each column cast to its inferred type."""
    scanned = scan_bar_files(spark, src).select(*BAR_COLUMNS)
    types = {r["column_name"]: r["data_type"] for r in csv_inferred_types(spark, src).collect()}
    return cast_to_types(scanned, types)


def bar_lake_load(spark: SparkSession, src: str, lake: str) -> DataFrame:
    """Copy the delivered lines unchanged into ``<lake>/raw`` (Parquet); skip the write on empty input."""
    raw = scan_bar_files(spark, src).select(*BAR_COLUMNS)
    path = os.path.join(lake, "raw")
    if not write_if_nonempty(raw, path):
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in BAR_COLUMNS]))
    return spark.read.parquet(path)


def bar_training_sets(spark: SparkSession, src: str, lake: str, seed: int = 42, database: str | None = "bar_lake",
                      weights=(0.6, 0.2, 0.2), max_files: int = 100) -> DataFrame:
    """The whole ETL job; returns one row per kept bar with its split and features.

    Raw copy -> features (codes counted over all rows) -> rows with any NULL
    feature dropped -> seeded 60/20/20 split by (file_path, line_no) -> a
    keyed feature table in the lake -> one CSV folder per split (header,
    at most ``max_files`` files, replaced on re-run) -> catalog tables, unless
    ``database`` is None.  Nothing is written when the input has no rows.
    """
    staged_path = os.path.join(lake, "staged_lines")
    # Parse the CSV files once into a keyed Parquet stage; every later step
    # (raw copy, code book, window, exports) reads the stage instead.
    if not write_if_nonempty(scan_bar_files(spark, src), staged_path):
        return spark.createDataFrame([], T.StructType(
            [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
             T.StructField("split", T.StringType())] + list(TRAINING_SCHEMA.fields)))
    scanned = spark.read.parquet(staged_path)
    scanned.select(*BAR_COLUMNS).write.mode("overwrite").parquet(os.path.join(lake, "raw"))
    bars = scanned.withColumnRenamed("source_file", "file_path")
    features = bar_features(bars, keep=("file_path", "line_no"))
    complete = features.dropna(subset=FEATURE_COLUMNS)
    split = split_weighted(complete, ["file_path", "line_no"], seed, weights)
    table_path = os.path.join(lake, "features")
    # The keyed table cuts the lineage: the three exports and the result all
    # read it instead of re-running the scan, window and joins.
    split.select(*RESULT_COLUMNS).write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    for name in SPLIT_NAMES:
        export_csv(table.where(F.col("split") == name).select(*FEATURE_COLUMNS), os.path.join(lake, name), max_files)
    if database is not None:
        register_bar_lake(spark, lake, database)
    return table


def register_bar_lake(spark: SparkSession, lake: str, database: str = "bar_lake") -> DataFrame:
    """Register raw (Parquet) and the three split folders (CSV with header) in the catalog."""
    tables = {"raw": (os.path.join(lake, "raw"), "parquet", None, {})}
    for name in SPLIT_NAMES:
        tables[name] = (os.path.join(lake, name), "csv", TRAINING_SCHEMA, {"header": "true"})
    return register_lake_tables(spark, database, tables)


def lake_catalog(spark: SparkSession, src: str, lake: str, database: str = "bar_lake", seed: int = 42) -> DataFrame:
    """Run the ETL, then list every registered column of the lake tables with its type."""
    bar_training_sets(spark, src, lake, seed, database=None)
    return register_bar_lake(spark, lake, database)


def _split(table: DataFrame, name: str) -> DataFrame:
    return table.where(F.col("split") == name)


def bar_model_training(spark: SparkSession, src: str, lake: str, seed: int = 42, database: str = "bar_lake",
                       model_name: str = "bar-linear") -> DataFrame:
    """ETL, then a linear regression of next_pct_change on the ten features; RMSE per split.

    The model is fitted on the train split (at most 100 passes), saved and
    registered in ``<lake>/model_table``.  Returns ``split, rows, rmse``.
    """
    table = bar_training_sets(spark, src, lake, seed, database)
    features = FEATURE_COLUMNS[1:]
    model = fit_pipeline(_split(table, "train"), columns_to_vector_stage(features),
                         linear_regressor("next_pct_change", max_iter=100))
    scored = model.transform(table)
    err = F.pow(F.col("next_pct_change") - F.col("prediction"), 2)
    report = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"))
    report = report.collect()
    location = save_model(model, lake, model_name)
    register_model(spark, os.path.join(lake, "model_table"), model_name, location)
    return spark.createDataFrame([(r["split"], r["rows"], r["rmse"]) for r in report],
                                 "split string, rows bigint, rmse double")


# Regularization strengths and elastic-net mixes tried by the model selection, in order.
REG_PARAMS = (0.0, 0.01, 0.1)
ELASTIC_NETS = (0.0, 0.5, 1.0)


def linear_model_selection(spark: SparkSession, src: str, lake: str, seed: int = 42,
                           database: str = "bar_lake") -> DataFrame:
    """Fit nine linear variants on train and keep the one with the least validation RMSE.

    All fits and errors come from one set of sums per split.
    """
    table = bar_training_sets(spark, src, lake, seed, database)
    sums = product_sums(table, FEATURE_COLUMNS[1:], "next_pct_change", ["split"])
    train, validation = sums["train",], sums["validation",]
    fits = [(r, e, train.fit(r, e)) for r in REG_PARAMS for e in ELASTIC_NETS]
    errors = [validation.rmse(weights) for _, _, weights in fits]
    best = errors.index(min(errors))
    save_model(PipelineModel(stages=[train.formula(fits[best][2])]), lake, "bar-linear-selected")
    rows = [(k + 1, r, e, errors[k], k == best) for k, (r, e, _) in enumerate(fits)]
    return spark.createDataFrame(rows, "variant int, reg_param double, elastic_net double, validation_rmse double, "
                                       "chosen boolean")


def lake_feature_refresh(spark: SparkSession, lake: str, table: str = "bars") -> DataFrame:
    """Rebuild ``<lake>/features`` from everything the incremental ingest loaded into ``<lake>/<table>``.

    Bars of one instrument are ordered by time, then source file, then the
    other columns' text; identical rows may come in either order without
    changing the result.
    """
    rows = spark.read.parquet(os.path.join(lake, table))
    text = rows.select("*", *[F.col(c).alias(f"_t_{c}") for c in BAR_COLUMNS])
    feats = bar_features(text, order_cols=["source_file", *[f"_t_{c}" for c in BAR_COLUMNS]],
                         keep=("source_file", "isin", "gmt_datetime"))
    path = os.path.join(lake, "features")
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

