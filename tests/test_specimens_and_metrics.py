"""LIBSVM parsing, error measures and scoring on small tables built here."""

from __future__ import annotations

import math

import pytest

from featurelake.operators.metrics import confusion_matrix, exact_median, mdape, rmse
from featurelake.operators.scoring import LinearModel, Variant, score_variants
from featurelake.sources.libsvm import parse_libsvm, read_libsvm, write_libsvm


def test_libsvm_lines(spark):
    lines = [
        (1, "15 1:1 3:0.5"),
        (2, "  9\t1:2 8:0.25  \t"),
        (3, ""),                    # blank line
        (4, "NA 1:1"),              # non-numeric label
        (5, "7 0:1"),               # index 0
        (6, "7 1:1 9:2"),           # ninth index
        (7, "7 3:1 2:2"),           # decreasing indices
        (8, "7 1:x"),               # unparsable value
        (9, "7"),                   # label only
        (10, "7 1:1e-3"),
    ]
    df = spark.createDataFrame(lines, "specimen_id long, line string")
    out = {r["specimen_id"]: r for r in parse_libsvm(df).collect()}
    assert out[1]["valid"] and out[1]["label"] == 15.0
    assert out[1]["features"] == [1.0, 0.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert out[2]["features"][7] == 0.25 and out[2]["label"] == 9.0
    assert [i for i in out if not out[i]["valid"]] == [3, 4, 5, 6, 7, 8]
    assert out[9]["features"] == [0.0] * 8 and out[10]["features"][0] == pytest.approx(0.001)


def test_libsvm_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(15.0, [1.0, 0.0, 0.5, 0.0, 0.0, 0.0, 0.0, 2.0]), (3.0, [0.0] * 8)],
                               "label double, features array<double>")
    write_libsvm(df, tmp_dir + "/set")
    back = read_libsvm(spark, tmp_dir + "/set", 8)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    text = "".join(r["value"] for r in spark.read.text(tmp_dir + "/set").collect())
    assert " 0:" not in text


def test_mdape_and_rmse_worked_example(spark):
    df = spark.createDataFrame([(10.0, 9.2), (8.0, 8.1), (5.0, 5.5), (4.0, 5.01), (0.0, 3.0)],
                               "label double, prediction double")
    m = mdape(df, "label", "prediction").first()
    assert m["mdape"] == pytest.approx(0.1625) and m["zero_labels"] == 1 and m["rows"] == 5
    r = rmse(df.where("label <> 0"), "label", "prediction").first()
    assert r["rmse"] == pytest.approx(0.692838, abs=1e-6)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_exact_median_even_odd_and_skew(spark, coalesce):
    rows = [("a", float(v), i) for i, v in enumerate([1, 2, 3, 10])] + [("b", 0.0, 100 + i) for i in range(40)] + \
           [("b", 7.0, 200)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {"a": 2.5, "b": 0.0}


def test_confusion_matrix_fills_zeros(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (2, 2)], "actual int, predicted int")
    out = {r["actual"]: r for r in confusion_matrix(df, "actual", "predicted", [0, 1, 2]).collect()}
    assert out[0]["pred_1"] == 2 and out[1]["pred_0"] == 0 and out[2]["pred_2"] == 1
    assert sum(sum(r[f"pred_{k}"] for k in range(3)) for r in out.values()) == 3


def test_variant_routing_and_shadow(spark):
    df = spark.createDataFrame([(i, [1.0] * 8) for i in range(4000)], "specimen_id long, features array<double>")
    variants = [Variant("a", 3.0, LinearModel(1.0, (1.0,) * 8)), Variant("b", 1.0, LinearModel(0.0, (0.0,) * 8))]
    split = score_variants(df, variants, "specimen_id", "split", seed=1)
    counts = {r["variant"]: r["count"] for r in split.groupBy("variant").count().collect()}
    assert sum(counts.values()) == 4000 and abs(counts["a"] / 4000 - 0.75) < 0.04
    assert {r["prediction"] for r in split.where("variant = 'a'").collect()} == {9.0}
    shadow = score_variants(df.limit(10), variants, "specimen_id", "shadow")
    assert shadow.count() == 20


def test_approx_mdape_rank_error_bound(spark):
    import random

    from featurelake.operators.metrics import approx_mdape

    rnd = random.Random(5)
    rows = [(float(rnd.randint(1, 30)), rnd.uniform(0, 40)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    got = approx_mdape(df, "label", "prediction").first()["mdape_approx"]
    errors = sorted(abs(y - math.ceil(p)) / y for y, p in rows)
    n = len(errors)
    assert got in errors
    ranks = [i + 1 for i, e in enumerate(errors) if e == got]
    assert any(abs(r - n / 2) <= 0.01 * n for r in ranks)


def test_payload_values_read_back(spark):
    from featurelake.operators.scoring import scoring_payloads
    from featurelake.operators.splits import assign_batches

    rows = [(i, [i / 7.0, 1e-5 * i, 0.0, -2.5, 1e10, 0.1, 0.2, 0.3]) for i in range(250)]
    df = spark.createDataFrame(rows, "specimen_id long, features array<double>")
    out = scoring_payloads(assign_batches(df, "specimen_id", 100), "specimen_id").orderBy("batch").collect()
    assert [r["rows"] for r in out] == [100, 100, 50]
    lines = [line for r in out for line in r["payload"].split("\n")]
    assert [[float(v) for v in line.split(",")] for line in lines] == [f for _, f in rows]
