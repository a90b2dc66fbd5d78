"""Fits from sums of products against MLlib, and models that keep their category codes, on made-up rows."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from featurelake.models.codes import CategoryCodes
from featurelake.models.least_squares import product_sums
from featurelake.plans.bar_models import delivery_scoring

BAR_SCHEMA = ("file_path string, line_no int, marketsegment string, isin string, securitytype string, "
              "startprice string, maxprice string, minprice string, endprice string, numberofcontracts string, "
              "numberoftrades string, date string, time string, received_at timestamp")


@pytest.mark.parametrize("reg_param, elastic_net", [(0.0, 0.0), (0.01, 0.0), (0.05, 0.5)])
def test_fits_from_sums_equal_mllib(spark, tmp_dir, reg_param, elastic_net):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 3)) * [1.0, 1e5, 1e-2] + [5.0, 1e6, 0.0]
    y = x @ [0.2, 1e-6, 4.0] + draw.normal(size=300) * 0.1
    rows = spark.createDataFrame([(int(k % 3), *map(float, r), float(v)) for k, (r, v) in enumerate(zip(x, y))],
                                 "part int, a double, b double, c double, y double")
    parts = product_sums(rows, ["a", "b", "c"], "y", ["part"])
    sums = reduce(add, parts.values())
    weights = sums.fit(reg_param, elastic_net)
    theirs = LinearRegression(labelCol="y", regParam=reg_param, elasticNetParam=elastic_net, tol=1e-12, maxIter=1000).fit(
        VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows))
    PipelineModel(stages=[sums.formula(weights)]).save(f"{tmp_dir}/model")
    formula = PipelineModel.load(f"{tmp_dir}/model").stages[0]
    assert np.allclose(formula.getOrDefault("coefficients"), theirs.coefficients.toArray(), rtol=1e-4, atol=1e-9)
    assert sums.rmse(weights) == pytest.approx(theirs.summary.rootMeanSquaredError, rel=1e-5)
    part = formula.transform(rows.filter("part = 1")).agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("prediction"), 2)))).first()[0]
    assert parts[1,].rmse(weights) == pytest.approx(part, rel=1e-9)


def test_codes_are_kept_with_the_model(spark, tmp_dir):
    train = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", None)], "s string, t string")
    PipelineModel(stages=[CategoryCodes.learned(train, ["s", "t"])]).save(f"{tmp_dir}/codes")
    raw = spark.createDataFrame([("a", "x"), ("b", None), ("new", "new"), (None, "x")], "s string, t string")
    coded = PipelineModel.load(f"{tmp_dir}/codes").transform(raw)
    assert {(r.s, r.s_category, r.t_category) for r in coded.collect()} == {
        ("a", 1.0, 0.0), ("b", 0.0, 1.0), ("new", 2.0, 1.0), (None, 2.0, 0.0)}


def test_scores_of_a_delivery_dont_depend_on_the_others(spark, tmp_dir):
    draw = np.random.default_rng(2)

    def line(k: int, day: int) -> tuple:
        when = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        high = str(round(float(draw.uniform(5, 9)), 3))
        return (f"{day}.csv", k, "S", f"I{k % 4}" if day < 90 or k else "unseen", "T", "5", high, "4", None if k == 1 else "5",
                str(k), "2", when.date().isoformat(), "09:00", when + dt.timedelta(hours=12))

    rows = [line(k, day) for day in range(0, 100, 3) for k in range(6)]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    whole = {(r.file_path, r.line_no): r for r in delivery_scoring(bars, f"{tmp_dir}/whole").collect()}
    assert {k[0] for k in whole} == {"90.csv", "93.csv", "96.csv", "99.csv"}
    assert all((r.forecast is None) == (r.line_no == 1) for r in whole.values())
    assert whole["93.csv", 0].isin_category == 4.0
    part = delivery_scoring(bars.filter("file_path not in ('90.csv', '99.csv')"), f"{tmp_dir}/part").collect()
    assert len(part) == 12 and all(whole[r.file_path, r.line_no] == r for r in part)
    assert delivery_scoring(bars.limit(0), f"{tmp_dir}/none").count() == 0
