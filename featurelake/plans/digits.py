"""Jobs over the digit-image records (28 x 28 x 1 grey images of ten classes).

A record is valid when its shape fields are 28, 28, 1, its ``image_raw``
holds exactly 784 bytes and its label is 0-9.  The jobs check, export,
decode and featurize records, train and tune classifiers with MLlib, and
report on predictions.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions.arrays import (one_hot, reshape_rows, scale_pixels, softmax, softmax_cross_entropy,
                                          top_class, unsigned_bytes)
from featurelake.functions.labels import binarize_label
from featurelake.models.network import fit_network, spread_examples
from featurelake.models.registry import save_model
from featurelake.models.training import array_to_vector_stage, fit_pipeline, spread
from featurelake.models.tuning import random_search
from featurelake.operators.conv import conv_features, score_with_function
from featurelake.operators.metrics import accuracy, confusion_matrix, threshold_curve
from featurelake.operators.splits import assign_chunks, split_holdout
from featurelake.session import scratch_path, stage
from featurelake.tables import read_table

SIDE = 28
PIXELS = SIDE * SIDE
CLASSES = list(range(10))


def valid_condition() -> F.Column:
    return ((F.col("height") == SIDE) & (F.col("width") == SIDE) & (F.col("depth") == 1)
            & (F.length("image_raw") == PIXELS) & F.col("label").between(0, 9))


def valid_digits(spark: SparkSession, tables_dir: str, subset: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "digits").where(valid_condition())
    if subset is not None:
        df = df.where(F.col("subset") == subset)
    return df


def with_pixels(df: DataFrame) -> DataFrame:
    return df.withColumn("pixels", unsigned_bytes("image_raw"))


def bright_count_prediction() -> F.Column:
    """Stand-in classifier: (number of pixel bytes >= 128) mod 10."""
    return (F.size(F.filter("pixels", lambda x: x >= 128)) % 10).cast("int")


def stand_in_logits() -> F.Column:
    """Stand-in logits: bytes 392..401 divided by 25.5."""
    return F.transform(F.slice("pixels", 393, 10), lambda b: b.cast("double") / F.lit(25.5))


# ---------------------------------------------------------------- checks and reports

def dataset_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subset: rows, labelled rows, bad labels, byte-length range, bad sizes, consistency."""
    df = read_table(spark, tables_dir, "digits")
    n = F.length("image_raw")
    out = df.groupBy("subset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("label").alias("labelled"),
        F.count_if(~F.col("label").between(0, 9)).alias("bad_label"),
        F.min(n).cast("int").alias("min_bytes"),
        F.max(n).cast("int").alias("max_bytes"),
        F.count_if(n != F.col("height") * F.col("width") * F.col("depth")).alias("bad_size"),
    )
    return out.withColumn("consistent", (F.col("labelled") == F.col("rows")) & (F.col("bad_label") == 0)
                          & (F.col("bad_size") == 0))


def confusion_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-class confusion matrix of the stand-in prediction on valid test records."""
    scored = with_pixels(valid_digits(spark, tables_dir, "test")).select(
        F.col("label").cast("int").alias("actual"), bright_count_prediction().alias("predicted"))
    return confusion_matrix(scored, "actual", "predicted", CLASSES)


def accuracy_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid records whose stand-in prediction equals the label, per subset."""
    scored = with_pixels(valid_digits(spark, tables_dir)).withColumn("predicted", bright_count_prediction())
    return accuracy(scored, "label", "predicted", ["subset"])


def cross_entropy_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean softmax cross-entropy of the stand-in logits per subset."""
    scored = with_pixels(valid_digits(spark, tables_dir)).withColumn(
        "loss", softmax_cross_entropy(stand_in_logits(), "label"))
    return scored.groupBy("subset").agg(F.count(F.lit(1)).alias("rows"), F.avg("loss").alias("cross_entropy"))


# ---------------------------------------------------------------- tensors

def pixel_scaling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_pixels(valid_digits(spark, tables_dir)).select("record_id", scale_pixels("pixels").alias("scaled"))


def tensor_reshape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    imgs = with_pixels(valid_digits(spark, tables_dir)).select("record_id", reshape_rows("pixels", SIDE, SIDE).alias("image"))
    return imgs.select("record_id", "image", F.flatten("image").alias("flat"))


def one_hot_labels_job(spark: SparkSession, tables_dir: str, depth: int = 10) -> DataFrame:
    df = read_table(spark, tables_dir, "digits")
    return df.select("record_id", "label", one_hot("label", depth).alias("onehot"))


def holdout_split_job(spark: SparkSession, tables_dir: str, n: int = 5000) -> DataFrame:
    train = valid_digits(spark, tables_dir, "train").select("record_id")
    return split_holdout(train, "record_id", n).select("record_id", "role")


def scoring_chunks_job(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    test = valid_digits(spark, tables_dir, "test").select("record_id")
    return assign_chunks(test, "record_id", n).select("record_id", "chunk")


def export_dense_vectors(df: DataFrame, path: str) -> None:
    """Write ``record_id, subset, features array<float>, label float`` as sharded Parquet."""
    out = with_pixels(df).select(
        "record_id", "subset",
        F.transform("pixels", lambda x: x.cast("float")).alias("features"),
        F.col("label").cast("float").alias("label"))
    out.write.mode("overwrite").parquet(path)


def dense_vector_export_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "dense-vectors")
    export_dense_vectors(valid_digits(spark, tables_dir), path)
    return spark.read.parquet(path).select("record_id", "subset", "features", "label")


def record_status() -> F.Column:
    """``written``, ``bad_label`` or ``bad_size`` (bad_size wins when both apply)."""
    size_ok = F.coalesce(F.length("image_raw") == F.col("height") * F.col("width") * F.col("depth"), F.lit(False))
    label_ok = F.coalesce(F.col("label").between(0, 9), F.lit(False))
    return F.when(~size_ok, F.lit("bad_size")).when(~label_ok, F.lit("bad_label")).otherwise(F.lit("written"))


def export_tensor_records(df: DataFrame, root: str) -> DataFrame:
    """Write accepted records per subset (one folder each); returns the status of every record."""
    staged = df.withColumn("status", record_status())
    (staged.where(F.col("status") == "written")
     .select("record_id", "subset", "height", "width", "depth", "label", "image_raw")
     .write.mode("overwrite").partitionBy("subset").parquet(root))
    return staged.select("record_id", "subset", "status")


def tensor_record_export_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return export_tensor_records(read_table(spark, tables_dir, "digits"), root or scratch_path(spark, "tensor-records"))


def decode_tensor_records(spark: SparkSession, root: str, size: int = PIXELS) -> DataFrame:
    """Read records back: ``record_id, label int, pixels array<int>``; a wrong byte length fails the job."""
    df = spark.read.parquet(root).select("record_id", "label", "image_raw")
    checked = F.when(F.length("image_raw") == size, F.col("image_raw")).otherwise(
        F.raise_error(F.concat(F.lit("image record of wrong size: "), F.col("record_id").cast("string"))))
    return df.select("record_id", F.col("label").cast("int").alias("label"),
                     unsigned_bytes(checked).alias("pixels"))


def tensor_record_decode_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "tensor-records")
    export_tensor_records(read_table(spark, tables_dir, "digits"), root)
    return decode_tensor_records(spark, root)


def seeded_conv_weights(seed: int = 42, filters1: int = 32, filters2: int = 64) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {
        "w1": rng.normal(0.0, 0.2, (5, 5, 1, filters1)),
        "b1": rng.normal(0.0, 0.05, filters1),
        "w2": rng.normal(0.0, 0.05, (5, 5, filters1, filters2)),
        "b2": rng.normal(0.0, 0.05, filters2),
    }


def conv_features_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    # The convolution costs far more per image than moving the image, so few input partitions are spread first.
    return conv_features(with_pixels(spread(valid_digits(spark, tables_dir))), "pixels", seeded_conv_weights(seed))


class SeededLinearDigitModel:
    """A fixed linear model over scaled pixels, standing in for a user's network."""

    def __init__(self, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.w = rng.normal(0.0, 0.05, (PIXELS, 10))
        self.b = rng.normal(0.0, 0.1, 10)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return x.reshape(x.shape[0], -1) @ self.w + self.b


def user_function_scoring_job(spark: SparkSession, tables_dir: str, batch_size: int = 100) -> DataFrame:
    scored = score_with_function(with_pixels(valid_digits(spark, tables_dir)), "pixels",
                                 lambda: SeededLinearDigitModel(), batch_size=batch_size)
    return scored.select("record_id", top_class("logits").cast("bigint").alias("classes"),
                         F.transform(softmax("logits"), lambda p: p.cast("float")).alias("probabilities"))


# ---------------------------------------------------------------- training workflows

def _zero_detector(train: DataFrame):
    lr = LogisticRegression(featuresCol="features_vec", labelCol="target", maxIter=100, family="binomial")
    return fit_pipeline(train, array_to_vector_stage("features"), lr)


def digit_zero_scores(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Train the digit-0 detector on valid train records and score valid test records in 4 chunks.

    The float32 vectors are exported once; training and scoring read that
    export instead of unpacking the image bytes again.
    """
    root = root or scratch_path(spark, "digit-zero")
    vectors = os.path.join(root, "vectors")
    export_dense_vectors(valid_digits(spark, tables_dir), vectors)
    exported = spark.read.parquet(vectors).select(
        "record_id", "subset", F.col("features").cast("array<double>").alias("features"),
        binarize_label("label", 0.0).alias("target"))
    model = _zero_detector(exported.where(F.col("subset") == "train"))
    save_model(model, root, "digit-zero")
    test = exported.where(F.col("subset") == "test")
    # only ids are ranked; the wide vectors then get their chunk by a join
    chunks = assign_chunks(test.select("record_id").distinct(), "record_id", 4)
    predictions = os.path.join(root, "predictions")
    model.transform(test.join(chunks, "record_id")).select(
        "record_id", F.col("target").alias("label"),
        vector_to_array("probability").getItem(1).alias("score"),
        F.col("prediction").alias("predicted_label"), "chunk").write.partitionBy("chunk").parquet(predictions)
    return spark.read.parquet(predictions).drop("chunk")


def digit_zero_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return digit_zero_scores(spark, tables_dir)


def digit_zero_detector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = digit_zero_scores(spark, tables_dir)
    return confusion_matrix(scored, "label", "predicted_label", [0.0, 1.0], prefix="predicted_",
                            actual_type="double").withColumnRenamed("label", "actual")


def _network_inputs(df: DataFrame) -> DataFrame:
    return with_pixels(df).select(
        "record_id", "label",
        F.transform("pixels", lambda x: x.cast("double") / F.lit(255.0)).alias("features"),
        F.col("label").cast("double").alias("target"))


def _fit_network(examples: DataFrame, passes: int, step_size: float, seed: int = 42, hidden: int = 1024) -> PipelineModel:
    """The network that scores ``_network_inputs``, trained on ``spread_examples``."""
    network = fit_network(examples, PIXELS, hidden, len(CLASSES), passes, step_size, seed=seed)
    return PipelineModel(stages=[array_to_vector_stage("features"), network])


def digit_network_training_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                               passes: int = 60) -> DataFrame:
    """A 1,024-unit network on scaled pixels; test records with class probabilities."""
    root = root or scratch_path(spark, "digit-network")
    examples = spread_examples(valid_digits(spark, tables_dir, "train"), "image_raw", "label")
    model = _fit_network(examples, passes, step_size=0.5)
    save_model(model, root, "digit-network")
    scored = model.transform(_network_inputs(valid_digits(spark, tables_dir, "test")))
    probs = vector_to_array("probability", "float32")
    return scored.select("record_id", "label", top_class(probs).cast("bigint").alias("classes"),
                         probs.alias("probabilities"))


def digit_tuning_search_job(spark: SparkSession, tables_dir: str, root: str | None = None, seed: int = 42,
                            trials: int = 4, parallel: int = 2, holdout: int = 5000, passes: int = 30) -> DataFrame:
    """Random search of the network's learning rate, validated on a hold-out of the train records."""
    root = root or scratch_path(spark, "digit-tuning")
    train_all = valid_digits(spark, tables_dir, "train")
    roles = split_holdout(train_all.select("record_id"), "record_id", holdout)
    staged = os.path.join(root, "roles")
    roles.write.mode("overwrite").parquet(staged)
    roles = spark.read.parquet(staged)
    # Tensor records of both parts, one folder per role.
    records = (train_all.join(roles, "record_id").withColumn("status", record_status())
               .where(F.col("status") == "written")
               .select("record_id", "height", "width", "depth", "label", "image_raw", "role"))
    folder = os.path.join(root, "records")
    records.write.mode("overwrite").partitionBy("role").parquet(folder)
    written = spark.read.schema(records.schema).parquet(folder)
    examples = spread_examples(written.where(F.col("role") == "train"), "image_raw", "label")
    # every trial scores the few held-out records, which lie in one file or two
    check_rows = stage(_network_inputs(written.where(F.col("role") == "validation"))
                       .repartition(spark.sparkContext.defaultParallelism), "held-out")

    def run_trial(trial: int, params: dict) -> tuple[float, str]:
        model = _fit_network(examples, passes, params["learning_rate"], seed + trial)
        raw = vector_to_array("rawPrediction")
        loss = model.transform(check_rows).select(softmax_cross_entropy(raw, "label").alias("l")).agg(
            F.avg("l")).first()[0]
        return loss, save_model(model, root, f"trial-{trial}")

    trials_df = random_search(spark, {"learning_rate": ("uniform", 0.01, 0.2)}, run_trial, trials, parallel, seed)
    table = trials_df.select("trial_id", F.col("params")["learning_rate"].cast("double").alias("learning_rate"),
                             "status", "objective", "model_path", "is_best")
    table.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "trials"))
    return spark.read.parquet(os.path.join(root, "trials"))


@F.pandas_udf(T.LongType())
def left_half_sum(images: pd.Series) -> pd.Series:
    """Sum of the pixel values in columns 0 to 13 of 28 x 28 images."""
    return images.map(lambda image: int(np.frombuffer(image, dtype=np.uint8).reshape(28, 28)[:, :14].sum()))


def detector_threshold_job(spark: SparkSession, tables_dir: str, min_recall: float = 0.95) -> DataFrame:
    """The threshold of the digit-0 detector for a wanted recall, by a stand-in score: the darker the left half, the higher."""
    score = 1 - left_half_sum("image_raw") / F.lit(99_960)
    scored = valid_digits(spark, tables_dir).select(
        score.alias("score"), (F.col("label") == 0).cast("int").alias("label"), (F.col("subset") == "train").alias("train"))
    return threshold_curve(scored, min_recall)
