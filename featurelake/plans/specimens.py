"""Jobs over the shell-specimen table (LIBSVM lines, ring-count regression).

The specimen table holds one LIBSVM line per specimen.  These jobs parse it,
split it reproducibly, score it with fixed or fitted models, and report
error measures per source and overall.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.models.registry import load_model, register_model, save_model
from featurelake.models.training import (Boosting, array_to_vector_stage, boosting_curve, fit_boosted_trees, fit_pipeline,
                                         linear_regressor)
from featurelake.models.tuning import draw_params, successive_halving
from featurelake.operators.metrics import ALL, approx_mdape, exact_median, mdape, rmse, with_overall, with_overall_row
from featurelake.operators.scoring import (LinearModel, Variant, libsvm_requests, pair_replies, score_linear, score_variants,
                                           scoring_payloads)
from featurelake.operators.splits import assign_batches, split_exact
from featurelake.session import scratch_path, stage
from featurelake.sources.libsvm import (feature, parse_libsvm, quarantine_invalid, read_libsvm, valid_specimens,
                                        write_libsvm)
from featurelake.tables import read_table

NUM_FEATURES = 8

# Stand-in ring-count model used by the report jobs: 2.5 + 22 * shell weight + 9 * height.
STAND_IN = LinearModel(2.5, (0.0, 0.0, 0.0, 9.0, 0.0, 0.0, 0.0, 22.0))

# Two fixed variants for the traffic-sharing jobs.
DEFAULT_VARIANTS = (
    Variant("model-a", 0.7, STAND_IN),
    Variant("model-b", 0.3, LinearModel(3.0, (0.0, 0.0, 8.0, 0.0, 0.0, 0.0, 0.0, 20.0))),
)


def stand_in_prediction() -> F.Column:
    """``2.5 + 22 * x8 + 9 * x4``, in that order of summation."""
    return F.lit(2.5) + F.lit(22.0) * feature(8) + F.lit(9.0) * feature(4)


def _specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_specimens(read_table(spark, tables_dir, "specimens"))


def _staged_specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid specimens, parsed once into the shared folder for jobs that pass over them several times."""
    return stage(_specimens(spark, tables_dir), "valid-specimens")


def libsvm_parse_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every valid line as label and 8 dense features; invalid lines go to a quarantine table."""
    parsed = parse_libsvm(read_table(spark, tables_dir, "specimens"), "line", NUM_FEATURES)
    quarantine_invalid(parsed, quarantine_path or scratch_path(spark, "specimen-quarantine"))
    return parsed.where("valid").select("specimen_id", "label", "features")


def mdape_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact MdAPE of the rounded-up stand-in prediction, per source and overall."""
    scored = _staged_specimens(spark, tables_dir).withColumn("prediction", stand_in_prediction())
    report = mdape(with_overall(scored, "source", ALL), "label", "prediction", ["source"])
    return with_overall_row(report, "source", ALL, ["rows", "zero_labels"])


def approx_mdape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate MdAPE (bounded-memory sketch) per source and overall."""
    scored = _specimens(spark, tables_dir).withColumn("prediction", stand_in_prediction())
    report = approx_mdape(with_overall(scored, "source", ALL), "label", "prediction", ["source"])
    return with_overall_row(report, "source", ALL, ["rows", "zero_labels"])


def rmse_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the unrounded stand-in prediction per source and overall."""
    scored = _specimens(spark, tables_dir).withColumn("prediction", stand_in_prediction())
    return _rmse_by_source(scored)


def _rmse_by_source(scored: DataFrame) -> DataFrame:
    # rollup computes per-source and overall sums in one aggregation.
    err = F.pow(F.col("label") - F.col("prediction"), 2)
    agg = scored.rollup("source").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"),
                                      F.grouping("source").alias("_g"))
    report = agg.select(F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("source")).alias("source"), "rows", "rmse")
    return with_overall_row(report, "source", ALL, ["rows"])


def exact_split_job(spark: SparkSession, tables_dir: str, seed: int = 42, percents=(70, 15, 15)) -> DataFrame:
    """70/15/15 exact split of the distinct valid specimens, leftovers dropped."""
    return split_exact(_staged_specimens(spark, tables_dir).select("specimen_id"), "specimen_id", seed, percents)


def scoring_batches_job(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Consecutive batches of ``size`` specimens in specimen_id order."""
    batched = assign_batches(_staged_specimens(spark, tables_dir).select("specimen_id"), "specimen_id", size)
    return batched.select("specimen_id", "batch", "rank")


def scoring_payloads_job(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """One CSV request payload per batch of 100 specimens."""
    batched = assign_batches(_staged_specimens(spark, tables_dir).select("specimen_id", "features"), "specimen_id", size)
    return scoring_payloads(batched, "specimen_id")


def batch_scoring_job(spark: SparkSession, tables_dir: str, model: LinearModel = STAND_IN) -> DataFrame:
    """One prediction per valid input row (repeats kept) from a fixed linear model."""
    parsed = parse_libsvm(read_table(spark, tables_dir, "specimens"), "line", NUM_FEATURES).where("valid")
    return score_linear(parsed, model).select("specimen_id", "label", "prediction")


def variant_scoring_job(spark: SparkSession, tables_dir: str, mode: str = "split", seed: int = 7,
                        variants=DEFAULT_VARIANTS) -> DataFrame:
    """Specimens routed to weighted variants (or all variants in shadow mode), with predictions."""
    scored = score_variants(_specimens(spark, tables_dir), variants, "specimen_id", mode, seed)
    return scored.select("specimen_id", "variant", "prediction")


def variant_quality_job(spark: SparkSession, tables_dir: str, variants=DEFAULT_VARIANTS) -> DataFrame:
    """Shadow traffic: every specimen scored by every variant, RMSE and MdAPE per variant."""
    scored = score_variants(_staged_specimens(spark, tables_dir), variants, "specimen_id", "shadow")
    errors = rmse(scored, "label", "prediction", ["variant"])
    med = mdape(scored, "label", "prediction", ["variant"]).select("variant", "mdape")
    return errors.join(med, "variant", "left").select("variant", "rows", "rmse", "mdape")


def _split_specimens(spark: SparkSession, tables_dir: str, seed: int = 42, percents=(70, 15, 15)) -> DataFrame:
    return split_exact(_staged_specimens(spark, tables_dir), "specimen_id", seed, percents)


def libsvm_split_write_job(spark: SparkSession, tables_dir: str, root: str | None = None, seed: int = 42) -> DataFrame:
    """Write one LIBSVM folder per exact split and read the three folders back."""
    root = root or scratch_path(spark, "specimen-splits")
    split = _split_specimens(spark, tables_dir, seed)
    staged = os.path.join(root, "staged")
    # Cut the lineage once: every split folder is written from the same assignment.
    split.write.mode("overwrite").parquet(staged)
    split = spark.read.parquet(staged)
    out = None
    for name in ("train", "validation", "test"):
        path = os.path.join(root, name)
        write_libsvm(split.where(F.col("split") == name), path)
        back = read_libsvm(spark, path, NUM_FEATURES).select(F.lit(name).alias("split"), "label", "features")
        out = back if out is None else out.unionByName(back)
    return out


def model_registry_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                       name: str = "ring-linear") -> DataFrame:
    """Fit, save and register a regression model, load it back by name and score with both."""
    root = root or scratch_path(spark, "model-registry")
    data = _staged_specimens(spark, tables_dir)
    model = fit_pipeline(data, array_to_vector_stage(), linear_regressor("label"))
    location = save_model(model, root, name)
    table = os.path.join(root, "model_table")
    register_model(spark, table, name, location)
    loaded = load_model(spark, table, name)
    before = model.transform(data).select("specimen_id", F.col("prediction").alias("before"))
    after = loaded.transform(data).select("specimen_id", F.col("prediction").alias("after"))
    return before.join(after, "specimen_id")


def validation_curve_job(spark: SparkSession, tables_dir: str, seed: int = 42, rounds: int = 50) -> DataFrame:
    """Validation RMSE of boosted trees after each boosting round."""
    split = stage(_split_specimens(spark, tables_dir, seed), "specimen-split")
    model = fit_boosted_trees(split.where(F.col("split") == "train"), array_to_vector_stage(), "label", rounds=rounds)
    return boosting_curve(model, split.where(F.col("split") == "validation"), "label")


def ring_regression_workflow_job(spark: SparkSession, tables_dir: str, root: str | None = None, seed: int = 42,
                                 rounds: int = 50, batch_size: int = 100) -> DataFrame:
    """Parse, split 70/15/15, write LIBSVM sets, train boosted trees, score test in batches, report."""
    root = root or scratch_path(spark, "ring-workflow")
    split = _split_specimens(spark, tables_dir, seed)
    staged = os.path.join(root, "splits")
    split.write.mode("overwrite").parquet(staged)
    split = spark.read.parquet(staged)
    for name in ("train", "validation", "test"):
        write_libsvm(split.where(F.col("split") == name), os.path.join(root, "libsvm", name))
    model = fit_boosted_trees(split.where(F.col("split") == "train"), array_to_vector_stage(), "label", rounds=rounds)
    save_model(model, root, "ring-boosted")
    # Validation error after every boosting round, kept beside the model.
    curve = boosting_curve(model, split.where(F.col("split") == "validation"), "label")
    curve.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "validation_curve"))
    test = assign_batches(split.where(F.col("split") == "test"), "specimen_id", batch_size)
    predictions = os.path.join(root, "predictions")
    model.transform(test).select("specimen_id", "batch", "label", "prediction").write.parquet(predictions)
    scored = spark.read.parquet(predictions)
    # Each measure is a one-row aggregate; the report is assembled from those scalars.
    sizes = split.groupBy().agg(*[F.count_if(F.col("split") == s).alias(s) for s in ("train", "validation", "test")]).first()
    err = rmse(scored, "label", "prediction").first()
    med = mdape(scored, "label", "prediction", absolute_label=True).first()
    return spark.createDataFrame(
        [(sizes["train"], sizes["validation"], sizes["test"], err["rmse"], med["mdape"], med["zero_labels"])],
        "train_rows bigint, validation_rows bigint, test_rows bigint, test_rmse double, test_mdape double, "
        "zero_labels bigint")


def regression_evaluator(label: str = "label") -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")


def specimen_feature_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and measurement (1-8): specimens, mean, population standard deviation and exact median.

    The eight features are turned into rows (one per specimen and feature),
    so every statistic is one grouped aggregation and the median is the
    distributed exact median.
    """
    long = _staged_specimens(spark, tables_dir).select(
        "source", "specimen_id", F.posexplode("features").alias("pos", "value"))
    long = long.select("source", (F.col("pos") + 1).alias("feature"), "value", "specimen_id")
    groups = ["source", "feature"]
    stats = long.groupBy(*groups).agg(F.count(F.lit(1)).alias("specimens"), F.avg("value").alias("mean"),
                                      F.stddev_pop("value").alias("stddev"))
    med = exact_median(long, "value", groups, out="median")
    return stats.join(med, groups, "left").select(*groups, "specimens", "mean", "stddev", "median")


def stand_in_reply(request: str = "request") -> Column:
    """What a model endpoint would answer: one number per LIBSVM line of the request, joined by commas."""
    def score(line: Column) -> Column:
        def x(i: int) -> Column:
            return F.coalesce(F.regexp_extract(line, rf"\s{i}:(\S+)", 1).try_cast("double"), F.lit(0.0))
        return (F.lit(2.5) + F.lit(22.0) * x(8) + F.lit(9.0) * x(4)).cast("string")

    return F.array_join(F.transform(F.split(request, "\n"), score), ",")


def request_scoring_job(spark: SparkSession, tables_dir: str, size: int = 100, root: str | None = None) -> DataFrame:
    """Score specimens through LIBSVM request texts of ``size`` lines; requests and replies are kept below ``root``."""
    path = os.path.join(root or scratch_path(spark, "request-scoring"), "replies")
    parsed = parse_libsvm(read_table(spark, tables_dir, "specimens"), "line", NUM_FEATURES).where("valid")
    batched = assign_batches(parsed.dropDuplicates(["specimen_id"]).select("specimen_id", "label", "line"),
                             "specimen_id", size).drop("rank")
    libsvm_requests(batched, "specimen_id").withColumn("reply", stand_in_reply()).write.parquet(path)
    return pair_replies(spark.read.parquet(path)).select(
        "specimen_id", "batch", "position", "label", "prediction", F.ceil("prediction").alias("rounded"))


def ring_tuning_job(spark: SparkSession, tables_dir: str, root: str | None = None, seed: int = 42, trials: int = 8,
                    budgets: Sequence[int] = (6, 12, 25, 50)) -> DataFrame:
    """Tune depth and learning rate of the boosted ring regressor, stopping poor settings early.

    Returns the trials table, which is written below ``root`` with the completed trial's model.
    """
    root = root or scratch_path(spark, "ring-tuning")
    split = stage(_split_specimens(spark, tables_dir, seed), "splits")
    train, validation, test = (split.where(F.col("split") == s) for s in ("train", "validation", "test"))
    settings = draw_params({"max_depth": ("int", 2, 6), "learning_rate": ("uniform", 0.01, 0.2)}, trials, seed)
    grown: dict[int, Boosting] = {}

    def grow(trial: int, setting: dict, rounds: int) -> float:
        if trial not in grown:
            grown[trial] = Boosting(train, array_to_vector_stage(), "label", max_depth=setting["max_depth"],
                                    step_size=setting["learning_rate"], seed=seed)
        grown[trial].grow(rounds)
        return rmse(grown[trial].model().transform(validation), "label", "prediction").first()["rmse"]

    rows = []
    for r in successive_halving(settings, grow, budgets):
        setting, test_rmse = settings[r["trial_id"] - 1], None
        if r["status"] == "Completed":
            model = grown[r["trial_id"]].model()
            save_model(model, root, "ring-tuned")
            test_rmse = rmse(model.transform(test), "label", "prediction").first()["rmse"]
        rows.append((r["trial_id"], r["budget"], setting["max_depth"], setting["learning_rate"], r["status"], r["objective"],
                     test_rmse, r["error"]))
    path = os.path.join(root, "trials")
    spark.createDataFrame(rows, "trial_id int, rounds int, max_depth int, learning_rate double, status string, "
                                "validation_rmse double, test_rmse double, error string").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)
