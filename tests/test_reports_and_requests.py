"""Leaderboard, daily prices, request scoring and whole-folder scans on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurelake.operators.runs import best_trial, run_leaderboard
from featurelake.operators.scoring import libsvm_requests, pair_replies
from featurelake.plans.bars import daily_prices
from featurelake.plans.specimens import stand_in_reply

T0 = dt.datetime(2024, 1, 1)


def test_leaderboard_ranks_by_last_value(spark):
    rows = [("a", 0, "accuracy = 0.9"), ("a", 1, "accuracy = 0.7"), ("a", 1, "accuracy = 0.8"),
            ("b", 0, "accuracy = 0.8"), ("b", 0, "accuracy = 0.8"), ("c", 0, "started")]
    logs = spark.createDataFrame([(r, T0 + dt.timedelta(hours=h), line) for r, h, line in rows],
                                 "run_id string, ts timestamp, line string")
    assert sorted(map(tuple, run_leaderboard(logs).collect())) == [
        ("a", 3, 0.8, 0.9, 1), ("b", 2, 0.8, 0.8, 2), ("c", 0, None, None, None)]
    assert sorted(map(tuple, run_leaderboard(logs, maximize=False).collect()))[0] == ("a", 3, 0.7, 0.7, 1)


def test_best_trial_can_maximize(spark):
    trials = spark.createDataFrame(
        [("s", 1, "Completed", 0.5, {"learning_rate": "0.1"}, "m1"), ("s", 2, "Completed", 0.9, {}, "m2"),
         ("s", 3, "Completed", 0.9, {}, "m3")],
        "search_id string, trial_id int, status string, objective double, params map<string,string>, model_path string")
    assert best_trial(trials).first()["trial_id"] == 1
    assert best_trial(trials, maximize=True).first()["trial_id"] == 2


def test_daily_prices_pass_over_nulls(spark):
    def bar(day, hour, first, last):
        return "I1", T0 + dt.timedelta(days=day, hours=hour), first, 9.0, 1.0, last, 2, None
    rows = [bar(0, 8, None, 4.0), bar(0, 9, 3.0, 5.0), bar(0, 10, 7.0, None), bar(4, 8, 1.0, 6.0)]
    bars = spark.createDataFrame(rows, "isin string, gmt_datetime timestamp, startprice double, maxprice double, "
                                       "minprice double, endprice double, numberofcontracts long, numberoftrades long")
    first, second = daily_prices(bars).orderBy("date").collect()
    assert tuple(first)[2:] == (3, 3.0, 9.0, 1.0, 5.0, 6, None, None, None)
    assert (second["previous_close"], second["daily_return"]) == (5.0, pytest.approx(0.2))


def test_requests_are_paired_with_replies_by_position(spark):
    rows = spark.createDataFrame([(2, 1.0, "1 4:1 8:0.5 ", 0), (1, 3.0, " 3 1:2", 0)],
                                 "id long, label double, line string, batch long")
    requests = libsvm_requests(rows, "id")
    assert requests.first()["request"] == "3 1:2\n1 4:1 8:0.5"
    got = pair_replies(requests.withColumn("reply", stand_in_reply())).orderBy("id").collect()
    assert [(r["id"], r["position"], r["prediction"]) for r in got] == [(1, 0, 2.5), (2, 1, 22.5)]
    for bad in ("1.0", "1.0,2.0,3.0", "1.0,x", "1.0,NaN"):
        with pytest.raises(PySparkException):
            pair_replies(requests.withColumn("reply", F.lit(bad))).collect()
