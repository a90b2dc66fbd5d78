"""Model training, tuning, registry and stream scoring on small planted data built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from featurelake.models.tuning import draw_params, random_search
from featurelake.plans.specimens import validation_curve_job


@pytest.fixture(scope="module")
def planted(spark):
    # made-up specimens: the label is a planted linear function of two features plus small noise
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        x = [rnd.random() for _ in range(8)]
        rows.append((i, 3.0 + 10.0 * x[7] + 4.0 * x[3] + rnd.gauss(0, 0.05), x))
    return spark.createDataFrame(rows, "specimen_id long, label double, features array<double>")


def test_validation_error_falls_over_fifty_rounds(spark, sf001):
    curve = validation_curve_job(spark, sf001).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, 51)) and curve[-1]["rmse"] < curve[0]["rmse"]


def test_random_search_is_seeded_and_picks_least(spark):
    space = {"learning_rate": ("uniform", 0.01, 0.2), "layers": ("choice", [1, 2])}
    assert draw_params(space, 4, 3) == draw_params(space, 4, 3)

    def trial(i, params):
        if i == 2:
            raise RuntimeError("made-up failure")
        return abs(params["learning_rate"] - 0.1), f"m{i}"

    rows = {r["trial_id"]: r for r in random_search(spark, space, trial, trials=4, parallel=2, seed=3).collect()}
    assert rows[2]["status"] == "Failed" and rows[2]["objective"] is None
    done = [r for r in rows.values() if r["status"] == "Completed"]
    best = min(done, key=lambda r: (r["objective"], r["trial_id"]))
    assert [r["trial_id"] for r in rows.values() if r["is_best"]] == [best["trial_id"]]


def test_ring_workflow_beats_median_predictor(spark, sf001):
    from featurelake.operators.metrics import mdape
    from featurelake.plans.specimens import _split_specimens, ring_regression_workflow_job

    report = ring_regression_workflow_job(spark, sf001, rounds=10).first()
    split = _split_specimens(spark, sf001)
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert (report["train_rows"], report["validation_rows"], report["test_rows"]) == (
        sizes["train"], sizes["validation"], sizes["test"])
    median = split.where("split = 'train'").agg(F.median("label")).first()[0]
    baseline = mdape(split.where("split = 'test'").withColumn("prediction", F.lit(median)), "label", "prediction",
                     absolute_label=True).first()["mdape"]
    assert report["test_mdape"] < baseline
