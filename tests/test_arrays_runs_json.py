"""Tensor functions, run reports and JSON documents on small tables built here."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelake.functions.arrays import (one_hot, reshape_rows, scale_pixels, softmax, softmax_cross_entropy,
                                          top_class, unsigned_bytes)
from featurelake.operators.conv import conv_features, conv_forward
from featurelake.operators.runs import best_trial, extract_log_metrics, latest_run_state
from featurelake.plans.payloads import enrich_events, parse_profiles
from featurelake.plans.responses import explode_csv_predictions, explode_json_predictions


def test_bytes_scale_reshape_onehot(spark):
    df = spark.createDataFrame([(bytes([0, 128, 255, 7]), 2), (b"", None)], "b binary, label long")
    out = df.select(unsigned_bytes("b").alias("px"), "label").withColumn("s", scale_pixels("px")).withColumn(
        "img", reshape_rows("px", 2, 2)).withColumn("oh", one_hot("label", 4)).collect()
    assert out[0]["px"] == [0, 128, 255, 7]
    assert out[0]["s"][1] == pytest.approx(0.501961, abs=1e-6) and out[0]["s"][2] == pytest.approx(1.0)
    assert out[0]["img"] == [[0, 128], [255, 7]] and out[0]["oh"] == [0, 0, 1, 0]
    assert out[1]["px"] == [] and out[1]["oh"] is None


def test_softmax_top_class_cross_entropy(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1000.0, 1000.0, 0.0],)], "z array<double>")
    out = df.select(softmax("z").alias("p"), top_class("z").alias("t"),
                    softmax_cross_entropy("z", F.lit(2)).alias("ce")).collect()
    assert out[0]["p"] == pytest.approx([0.090031, 0.244728, 0.665241], abs=1e-6) and out[0]["t"] == 2
    assert out[0]["ce"] == pytest.approx(0.407606, abs=1e-6)
    assert out[1]["p"] == pytest.approx([0.5, 0.5, 0.0]) and out[1]["t"] == 0
    assert out[1]["ce"] == pytest.approx(1000.693147, abs=1e-6)


def test_conv_forward_matches_loops():
    rng = np.random.default_rng(0)
    x = rng.random((2, 8, 8, 1))
    w = {"w1": rng.normal(size=(5, 5, 1, 3)), "b1": rng.normal(size=3),
         "w2": rng.normal(size=(5, 5, 3, 2)), "b2": rng.normal(size=2)}

    def layer(inp, k, b):
        h, wd, c = inp.shape
        out = np.zeros((h, wd, k.shape[-1]))
        for y in range(h):
            for xx in range(wd):
                for f in range(k.shape[-1]):
                    s = b[f]
                    for dy in range(5):
                        for dx in range(5):
                            yy, xc = y + dy - 2, xx + dx - 2
                            if 0 <= yy < h and 0 <= xc < wd:
                                s += float(np.dot(inp[yy, xc, :], k[dy, dx, :, f]))
                    out[y, xx, f] = max(0.0, s)
        return out.reshape(h // 2, 2, wd // 2, 2, -1).max(axis=(1, 3))

    for i in range(2):
        want = layer(layer(x[i], w["w1"], w["b1"]), w["w2"], w["b2"]).reshape(-1)
        assert np.allclose(conv_forward(x[i:i + 1], w)[0], want)


def test_conv_features_of_dark_and_repeated_images(spark):
    rng = np.random.default_rng(1)
    images = rng.integers(0, 256, (70, 8, 8))
    images[3] = 0
    images[69] = images[5]
    w = {"w1": rng.normal(size=(5, 5, 1, 3)), "b1": np.array([-0.5, 0.0, 0.5]),
         "w2": rng.normal(size=(5, 5, 3, 2)), "b2": np.array([0.25, -0.25])}

    def layer(x, k, b):
        padded = np.pad(x, ((0, 0), (2, 2), (2, 2), (0, 0)))
        h = x.shape[1]
        sums = sum(padded[:, i:i + h, j:j + h] @ k[i, j] for i in range(5) for j in range(5))
        return np.maximum(sums + b, 0).reshape(len(x), h // 2, 2, h // 2, 2, -1).max(axis=(2, 4))

    want = layer(layer(images[..., None] / 255.0, w["w1"], w["b1"]), w["w2"], w["b2"]).reshape(70, -1)
    # every id stands for two images
    rows = spark.createDataFrame([(i // 2, images[i].reshape(-1).tolist()) for i in range(70)],
                                 "record_id bigint, pixels array<int>").coalesce(1)
    got = conv_features(rows, "pixels", w, side=8).collect()
    assert [r["record_id"] for r in got] == [i // 2 for i in range(70)]
    assert np.allclose([r["features"] for r in got], want, rtol=1e-6, atol=1e-6)


def test_latest_run_state_rules(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    later = t0 + dt.timedelta(seconds=1)
    rows = [
        ("r1", "etl", t0, "RUNNING", None),
        ("r1", "etl", later, " succeeded", None),
        ("r1", "train", later, "Completed", None),
        ("r1", "train", later, "failed", "boom"),          # same second: Failed wins
        ("r1", "deploy", t0, "InService", None),
        ("r1", "deploy", later, "RollingBack", None),      # unknown status: Running
        ("r1", "deploy", later, "RollingBack", None),      # repeated poll
    ]
    df = spark.createDataFrame(rows, "run_id string, stage string, ts timestamp, raw_status string, error string")
    out = {r["stage"]: r for r in latest_run_state(df).collect()}
    assert out["etl"]["state"] == "Succeeded" and out["etl"]["error"] == ""
    assert out["train"]["state"] == "Failed" and out["train"]["error"] == "boom"
    assert out["deploy"]["state"] == "Running"


def test_log_metric_patterns(spark):
    t = dt.datetime(2024, 1, 1)
    lines = ["step 3: loss = 0.25, accuracy = 0.91", "loss=-0.25", "loss = 1.5e-05", "loss = nan",
             "INFO validation-rmse:0.3", "Verlust: loss = 0,25", "loss = -2.5 and loss = 3"]
    df = spark.createDataFrame([("r", t, s) for s in lines], "run_id string, ts timestamp, line string")
    got = sorted((r["metric"], r["value"]) for r in extract_log_metrics(df).collect())
    assert got == sorted([("loss", 0.25), ("accuracy", 0.91), ("loss", 1.5e-05), ("validation_rmse", 0.3),
                          ("loss", -2.5), ("loss", 3.0)])


def test_best_trial_ties_nan_and_empty(spark):
    rows = [
        ("s1", 1, {"learning_rate": "0.1"}, "Completed", 0.2, "m1"),
        ("s1", 2, {"learning_rate": "x"}, "Completed", 0.2, "m2"),
        ("s1", 3, {}, "Failed", 0.1, None),
        ("s2", 1, {}, "Completed", float("nan"), "m3"),
        ("s3", 1, {}, "InProgress", None, None),
    ]
    df = spark.createDataFrame(rows, "search_id string, trial_id int, params map<string,string>, status string, "
                                     "objective double, model_path string")
    out = best_trial(df).collect()
    assert len(out) == 1 and out[0]["trial_id"] == 1 and out[0]["learning_rate"] == 0.1


def test_event_enrichment(spark):
    bodies = [
        (1, '{"A": 10, "B": 50, "D": 120}'),
        (2, '{\n  "A": 9223372036854775807,\n  "B": 1\n}'),   # the sum leaves 64 bits
        (3, '{"A": 1, "B": 2'),                                 # cut off midway
        (4, '{}'),
        (5, '{"A": 1.5, "B": "2", "note": "caf\\u00e9"}'),
    ]
    df = spark.createDataFrame(bodies, "event_id long, body string")
    out = {r["event_id"]: r for r in enrich_events(df).collect()}
    assert set(out) == {1, 2, 4, 5}
    assert out[1]["S"] == 60 and json.loads(out[1]["enriched"]) == {"A": 10, "B": 50, "D": 120, "S_state1": {"S": 60}}
    assert out[2]["S"] is None and json.loads(out[2]["enriched"])["S_state1"] == {"S": None}
    assert json.loads(out[4]["enriched"]) == {"S_state1": {"S": None}}
    assert out[5]["A"] is None and json.loads(out[5]["enriched"])["note"] == "café"


def test_profiles_round_trip(spark):
    # made-up profile documents
    docs = [(1, '{"name": "Ana", "age": 3, "handles": {"chat": null}, "languages": {"spoken": []}}'),
            (2, '{"name": "Jos\\u00e9"}'), (3, '{"name": ')]
    out = {r["event_id"]: r for r in parse_profiles(spark.createDataFrame(docs, "event_id long, body string")).collect()}
    assert set(out) == {1, 2}
    assert out[1]["handles"] == {"chat": None} and out[1]["languages"] == {"spoken": []}
    assert out[2]["name"] == "José" and json.loads(out[2]["json"])["age"] is None


def test_prediction_replies(spark):
    rows = [(1, "text/csv", "1.5, nan,abc,2\n"), (2, "text/csv", ""),
            (3, "application/json", '{"predictions": [{"score": 0.9, "predicted_label": 1.0}]}'),
            (4, "application/json;probs", "[[0.1, 0.9], []]"),
            (5, "application/json", "<html>error</html>")]
    df = spark.createDataFrame(rows, "batch_id long, content_type string, body string")
    csv_rows = sorted((r["batch_id"], r["position"], r["value"]) for r in explode_csv_predictions(
        df.where("content_type = 'text/csv'")).collect())
    assert csv_rows[0] == (1, 0, 1.5) and np.isnan(csv_rows[1][2]) and csv_rows[2][2] is None and len(csv_rows) == 4
    parsed = explode_json_predictions(df).collect()
    assert sorted((r["batch_id"], r["position"]) for r in parsed) == [(3, 0), (4, 0), (4, 1)]
