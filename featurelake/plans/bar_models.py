"""Jobs that keep the next-bar regressor in service: history of its data, drift, forecasts and monthly retraining."""

from __future__ import annotations

import os
from functools import reduce
from operator import add

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.parsing import utc_day, utc_month
from featurelake.models.codes import CategoryCodes
from featurelake.models.least_squares import product_sums
from featurelake.models.registry import load_model, register_model, save_model
from featurelake.models.training import columns_to_vector_stage, fit_pipeline, linear_regressor
from featurelake.operators.bar_quality import current_bars
from featurelake.operators.drift import monthly_drift
from featurelake.operators.error_trend import add_dates, error_trend, summary_table
from featurelake.operators.features import (CATEGORY_COLUMNS, COUNT_COLUMNS, FEATURE_COLUMNS, PRICE_COLUMNS,
                                            bar_features, category_codebook, encode_categories, next_value_label,
                                            parse_bar_fields, relative_range)
from featurelake.operators.versions import merge_into_history, read_history
from featurelake.session import scratch_path, stage
from featurelake.tables import read_table

LABEL, *FEATURES = FEATURE_COLUMNS


def bar_version_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every delivery into the bar history table, and return it."""
    path = table_path or scratch_path(spark, "bar-history")
    merge_into_history(spark, path, read_table(spark, tables_dir, "bars"))
    return read_history(spark, path)


def bar_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each month's bar features from all earlier months, to tell when a model no longer fits."""
    bars = relative_range(current_bars(read_table(spark, tables_dir, "bars")))
    return monthly_drift(bars.withColumn("month", utc_month("gmt_datetime")), "month",
                         ["pct_change", *PRICE_COLUMNS, *COUNT_COLUMNS])


def with_next_bar(current: DataFrame) -> DataFrame:
    """Current bars with their range, and the time and range (the label) of the instrument's next bar."""
    own = relative_range(current).withColumn("_bar", F.struct("gmt_datetime", "pct_change"))
    linked = next_value_label(own, "_bar", "isin", "gmt_datetime", ["file_path", "line_no"], "_next")
    return linked.select("*", F.col("_next.gmt_datetime").alias("next_gmt_datetime"), F.col("_next.pct_change").alias(LABEL))


def linked_bar_features(bars: DataFrame) -> DataFrame:
    """Label and features of each current bar, with the time of the instrument's next bar (NULL for its latest)."""
    current = stage(current_bars(bars), "current-bars")
    book = stage(category_codebook(current), "category-codebook")
    coded = encode_categories(with_next_bar(current), CATEGORY_COLUMNS, book)
    return stage(coded.select("isin", "gmt_datetime", "next_gmt_datetime", *FEATURE_COLUMNS), "linked-features")


def _fit(rows: DataFrame) -> PipelineModel:
    return fit_pipeline(rows, columns_to_vector_stage(FEATURES), linear_regressor(LABEL))


def next_bar_forecast(bars: DataFrame, root: str, name: str = "next-bar-linear") -> DataFrame:
    """Forecast every instrument's next range from its latest bar.

    The regressor learns from all bars whose next bar is known, is registered below ``root`` and scores as loaded by
    name.  The forecast is NULL where the latest bar lacks a feature, and everywhere when no bar could train.
    """
    spark = bars.sparkSession
    rows = linked_bar_features(bars)
    latest = rows.where(F.col("next_gmt_datetime").isNull())
    train = rows.dropna(subset=FEATURE_COLUMNS)
    out = ["isin", "gmt_datetime", "pct_change"]
    if train.isEmpty():
        return latest.select(*out, F.lit(None).cast("double").alias("forecast"))
    table = os.path.join(root, "model_table")
    register_model(spark, table, name, save_model(_fit(train), root, name))
    scored = load_model(spark, table, name).transform(latest.dropna(subset=FEATURES))
    return latest.select(*out).join(scored.select("isin", F.col("prediction").alias("forecast")), "isin", "left")


def next_bar_forecast_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The next relative range of every instrument."""
    return next_bar_forecast(read_table(spark, tables_dir, "bars"), root or scratch_path(spark, "next-bar-forecast"))


def monthly_retraining(bars: DataFrame, root: str, name: str = "next-bar-monthly") -> DataFrame:
    """Replay monthly retraining: learn from the past, test on the new month, promote only a better model.

    A month's model learns from bars that were followed by another before the month began.  All fits and errors come
    from monthly sums, so the bars are read a fixed number of times, however many months there are.  Each promoted
    model takes over ``name`` in the model table.
    """
    spark = bars.sparkSession
    rows = stage(linked_bar_features(bars).dropna(subset=FEATURE_COLUMNS).withColumns(
        {"month": utc_month("gmt_datetime"), "known_in": utc_month("next_gmt_datetime")}), "monthly-features")
    sums = product_sums(rows, FEATURES, LABEL, ["month", "known_in"])
    report, current = [], None
    for month in sorted({own for own, _ in sums}):
        past = [s for (_, known), s in sums.items() if known < month]
        if not past:
            continue
        train, test = reduce(add, past), reduce(add, [s for (own, _), s in sums.items() if own == month])
        new = train.fit()
        new_rmse, old_rmse = test.rmse(new), None if current is None else test.rmse(current)
        promoted = old_rmse is None or new_rmse < old_rmse
        if promoted:
            current = new
            model = PipelineModel(stages=[train.formula(new)])
            register_model(spark, os.path.join(root, "model_table"), name, save_model(model, root, name))
        report.append((month, train.rows, test.rows, train.rmse(new), new_rmse, old_rmse, promoted))
    return spark.createDataFrame(report, "month date, train_rows bigint, test_rows bigint, train_rmse double, "
                                         "new_rmse double, current_rmse double, promoted boolean")


def monthly_retraining_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One row per month with the errors of the new and the current model, and whether the new one was promoted."""
    return monthly_retraining(read_table(spark, tables_dir, "bars"), root or scratch_path(spark, "monthly-retraining"))


def delivery_scoring(bars: DataFrame, root: str, train_days: int = 90, name: str = "next-bar-raw") -> DataFrame:
    """Train on the bars of the first ``train_days`` days, and score all later ones as they were delivered.

    The registered model holds the category codes it was trained with, so raw bars are all it needs, and a bar's
    forecast doesn't depend on what else is scored.  It is NULL where a feature is, or when no bar could train.
    """
    spark = bars.sparkSession
    start = F.lit(bars.agg(F.min("received_at")).first()[0]).cast("timestamp") + F.make_dt_interval(F.lit(train_days))
    early = bars.where(F.col("received_at") < start)
    train = stage(bar_features(early).dropna(subset=FEATURE_COLUMNS), "early-features")
    sums = product_sums(train, FEATURES, LABEL, []).get(())
    # without a row to train on, the constant NULL takes the formula's place
    formula = [sums.formula(sums.fit(), "forecast")] if sums else []
    model = PipelineModel(stages=[CategoryCodes.learned(early, CATEGORY_COLUMNS), *formula])
    table = os.path.join(root, "model_table")
    register_model(spark, table, name, save_model(model, root, name))
    later = relative_range(parse_bar_fields(bars.where(F.col("received_at") >= start)))
    scored = load_model(spark, table, name).transform(later)
    forecast = F.col("forecast") if formula else F.lit(None).cast("double").alias("forecast")
    return scored.select("file_path", "line_no", "pct_change", *[f"{c}_category" for c in CATEGORY_COLUMNS], forecast)


def delivery_scoring_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Forecasts for the bars of all deliveries after the first 90 days."""
    return delivery_scoring(read_table(spark, tables_dir, "bars"), root or scratch_path(spark, "delivery-scoring"))


def forecast_error_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Daily error of forecasting that a bar's range stays as it is: the baseline that a regressor must beat.

    An error belongs to the date of the next bar, when it becomes known.
    """
    bars = with_next_bar(stage(current_bars(read_table(spark, tables_dir, "bars")), "current-bars"))
    error = F.try_divide(F.abs(F.col(LABEL) - F.col("pct_change")), F.col(LABEL))
    table = summary_table(spark, table_path or scratch_path(spark, "forecast-errors"))
    add_dates(table, bars.select(utc_day("next_gmt_datetime").alias("date"), error.alias("error")))
    return error_trend(table)
