"""Distributed positions and splits against brute force, under several partitionings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from featurelake.operators.ranking import ordinal_rank
from featurelake.operators.splits import (assign_batches, assign_chunks, exact_quotas, split_exact, split_holdout,
                                          split_weighted)


@pytest.fixture()
def many_parts(spark):
    """Small inputs stay spread over several partitions, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rank_matches_sort_with_many_partitions(spark, many_parts):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.random()) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, g string, x double").repartition(7)
    got = {r["id"]: r["rank"] for r in ordinal_rank(df, F.struct("x", "id"), ["g"]).collect()}
    for g in ("a", "b", None):
        members = sorted((x, i) for i, gg, x in rows if gg == g)
        for pos, (_, i) in enumerate(members, start=1):
            assert got[i] == pos


def test_exact_quotas_formula():
    assert exact_quotas(10, (70, 15, 15)) == [7, 1, 1]
    assert exact_quotas(90, (70, 15, 15)) == [62, 13, 13]
    assert exact_quotas(4177, (70, 15, 15)) == [2923, 626, 626]
    assert exact_quotas(10000, (70, 15, 15)) == [7000, 1500, 1500]


def test_exact_split_sizes_and_partitioning(spark, many_parts):
    df = spark.createDataFrame([(i,) for i in range(90)], "id long")
    a = {r["id"]: r["split"] for r in split_exact(df.repartition(1), "id", 5).collect()}
    b = {r["id"]: r["split"] for r in split_exact(df.repartition(9), "id", 5).collect()}
    assert a == b
    sizes = {s: sum(1 for v in a.values() if v == s) for s in ("train", "validation", "test")}
    assert sizes == {"train": 62, "validation": 13, "test": 13} and len(a) == 88


def test_weighted_split_is_stable_and_near_weights(spark):
    df = spark.createDataFrame([(f"f{i % 7}.csv", i) for i in range(20000)], "file_path string, line_no int")
    one = split_weighted(df.repartition(3), ["file_path", "line_no"], 11)
    two = split_weighted(df.repartition(11).orderBy(F.rand()), ["file_path", "line_no"], 11)
    assert sorted(one.collect()) == sorted(two.collect())
    counts = {r["split"]: r["count"] for r in one.groupBy("split").count().collect()}
    n = 20000
    for name, w in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        assert abs(counts[name] / n - w) <= 4 * (w * (1 - w) / n) ** 0.5


def test_holdout_batches_and_chunks(spark, many_parts):
    df = spark.createDataFrame([(i * 3,) for i in range(250)], "id long").repartition(4)
    roles = {r["id"]: r["role"] for r in split_holdout(df, "id", 100).collect()}
    assert sum(1 for v in roles.values() if v == "validation") == 100
    assert all(roles[i * 3] == "validation" for i in range(100))
    batches = {r["id"]: r["batch"] for r in assign_batches(df, "id", 100).collect()}
    assert [sum(1 for v in batches.values() if v == b) for b in range(3)] == [100, 100, 50]
    ten = spark.createDataFrame([(i,) for i in range(10)], "id long")
    chunks = [r["chunk"] for r in assign_chunks(ten, "id", 4).orderBy("id").collect()]
    assert chunks == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    three = spark.createDataFrame([(i,) for i in range(3)], "id long")
    assert [r["chunk"] for r in assign_chunks(three, "id", 4).orderBy("id").collect()] == [1, 2, 3]


def test_left_over_rows_can_join_a_split(spark):
    df = spark.range(90)
    counts = {r["split"]: r["count"] for r in split_exact(df, "id", 5, remainder="train").groupBy("split").count().collect()}
    assert counts == {"train": 64, "validation": 13, "test": 13}


def test_ranking_keeps_wide_rows_and_null_groups(spark, many_parts):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, null, id % 3) g", "array_repeat(id * 1.5D, 784) wide")
    got = ordinal_rank(df, F.struct(-F.col("id")), ["g"]).collect()
    assert len(got) == 300
    assert all(r["rank"] == 100 - r["id"] // 3 and r["wide"] == [r["id"] * 1.5] * 784 for r in got)


def test_sorting_moves_no_copies_of_the_keys(spark, monkeypatch):
    from featurelake.operators import ranking

    staged = []
    monkeypatch.setattr(ranking, "stage", lambda df, name: staged.append(df) or df)
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "kind string, n int, other string")
    ranking.ordinal_rank(rows, F.struct("n", "other"), ["kind"])
    plan = staged[0]._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().head()
    assert plan.output().size() == len(rows.columns)
