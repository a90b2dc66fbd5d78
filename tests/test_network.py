"""The network trained by mini-batches, on small planted images built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from featurelake.functions.arrays import unsigned_bytes
from featurelake.models.network import fit_network, spread_examples
from featurelake.plans import digits


def test_brightest_pixel_is_learnt(spark):
    # made up for the test: the class is the brightest of four pixels
    pixels = np.random.default_rng(1).integers(0, 256, (4000, 4))
    rows = spark.createDataFrame([(bytes(p.tolist()), int(p.argmax())) for p in pixels], "data binary, label int")
    model = fit_network(spread_examples(rows, "data", "label"), 4, 32, 4, passes=30, step_size=4.0, tol=-1.0)
    scaled = F.transform(unsigned_bytes("data"), lambda x: x / 255)
    scored = model.transform(rows.select("label", array_to_vector(scaled).alias("features_vec")))
    assert scored.where("prediction = label").count() > 3400


def test_nothing_to_train_on_is_an_error(spark):
    rows = spark.createDataFrame([], "data binary, label int")
    with pytest.raises(ValueError, match="no examples"):
        fit_network(spread_examples(rows, "data", "label"), 8, 4, 2, passes=1, step_size=1.0)


def test_trials_score_held_out_records_without_the_whole_table(spark, tmp_dir, monkeypatch):
    # made up for the test: images of one brightness each
    rows = [(i, "train", 28, 28, 1, i % 10, bytes([i]) * 784) for i in range(40)]
    spark.createDataFrame(rows, "record_id long, subset string, height long, width long, depth long, label long, "
                                "image_raw binary").write.parquet(f"{tmp_dir}/digits.parquet")
    scored = []

    class Model:
        def transform(self, records):
            scored.append((records.count(), records.inputFiles()))
            raise ValueError("seen enough")

    monkeypatch.setattr(digits, "_fit_network", lambda *args: Model())
    trials = digits.digit_tuning_search_job(spark, tmp_dir, holdout=10).collect()
    assert {t["status"] for t in trials} == {"Failed"} and [n for n, _ in scored] == [10] * 4
    assert not [f for _, files in scored for f in files if "digits.parquet" in f]
