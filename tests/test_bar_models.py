"""Bar history, drift, forecasts and monthly retraining on small bar tables built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from featurelake.models.registry import read_model_table
from featurelake.operators.drift import monthly_drift
from featurelake.operators.versions import merge_into_history, read_history
from featurelake.plans.bar_models import monthly_retraining, next_bar_forecast

BAR_SCHEMA = ("file_path string, line_no int, marketsegment string, isin string, securitytype string, "
              "startprice string, maxprice string, minprice string, endprice string, numberofcontracts string, "
              "numberoftrades string, date string, time string, received_at timestamp")


def bar(isin, day, close, received=1, line=1, high=None, contracts="5"):
    """A made-up delivered line; ``day`` counts from 1 January 2024."""
    date = (dt.date(2024, 1, 1) + dt.timedelta(days=day)).isoformat()
    return (f"f{received}.csv", line, "SEG", isin, "T", "10", str(high or close), "1", str(close), contracts, "3", date,
            "10:00", dt.datetime(2024, 6, received))


def bars_table(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def history_rows(spark, path):
    return sorted(tuple(r) for r in read_history(spark, path).select(
        "isin", "gmt_datetime", "version", "endprice", "valid_from", "valid_to").collect())


def test_history_by_delivery_equals_one_merge_and_repeats_change_nothing(spark, tmp_dir):
    deliveries = [[bar("A", 0, 4, 1), bar("B", 40, 7, 1)],
                  [bar("A", 0, 4, 2)],                                   # delivered again, unchanged
                  [bar("A", 0, 5, 3, line=1), bar("A", 0, 6, 3, line=2)],  # the later line counts
                  [bar("A", 0, 4, 4), bar(None, 0, 4, 4)]]                # the old value returns; no instrument
    whole, stepwise = f"{tmp_dir}/whole", f"{tmp_dir}/steps"
    merge_into_history(spark, whole, bars_table(spark, sum(deliveries, [])))
    for rows in deliveries:
        merge_into_history(spark, stepwise, bars_table(spark, rows))
    expected = history_rows(spark, whole)
    assert [(r[0], r[2], r[3]) for r in expected] == [("A", 1, 4.0), ("A", 2, 6.0), ("A", 3, 4.0), ("B", 1, 7.0)]
    assert expected[0][5] == expected[1][4] and expected[2][5] is None
    assert history_rows(spark, stepwise) == expected
    for rows in deliveries[1:3]:
        merge_into_history(spark, stepwise, bars_table(spark, rows))
    assert history_rows(spark, stepwise) == expected


def test_history_of_no_bars(spark, tmp_dir):
    merge_into_history(spark, f"{tmp_dir}/none", bars_table(spark, []))
    assert history_rows(spark, f"{tmp_dir}/none") == []


def test_drift_matches_plain_search(spark):
    rnd = random.Random(3)
    rows = [(dt.date(2023 + m // 12, m % 12 + 1, 1), rnd.choice([None, 0.0, 1.0, 2.5, rnd.random() * 3]) if m != 4 else None)
            for m in (0, 1, 2, 4, 5, 9, 13) for _ in range(rnd.randint(1, 30))]
    out = {r["month"]: r for r in monthly_drift(spark.createDataFrame(rows, "m date, x double"), "m", ["x"]).collect()}
    months = sorted({m for m, _ in rows})
    assert sorted(out) == months[1:]
    for month in months[1:]:
        own = [v for m, v in rows if m == month and v is not None]
        past = [v for m, v in rows if m < month and v is not None]
        got = out[month]
        assert (got["rows"], got["earlier_rows"]) == (len(own), len(past))
        if not own or not past:
            assert got["distance"] is None
            continue
        gaps = [abs(sum(v <= at for v in own) / len(own) - sum(v <= at for v in past) / len(past)) for at in own + past]
        assert got["distance"] == pytest.approx(max(gaps), abs=1e-12)


def test_drift_is_one_when_all_values_rise(spark):
    rows = [(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 2, 1), 2.0), (dt.date(2024, 3, 1), 0.5)]
    out = monthly_drift(spark.createDataFrame(rows, "m date, x double"), "m", ["x"]).collect()
    assert [r["distance"] for r in out] == [1.0, 1.0]


def random_bars(spark, days=100, scale=1.0):
    rnd = random.Random(5)
    return bars_table(spark, [bar(isin, day, scale * rnd.randint(50, 90), high=scale * rnd.randint(90, 120),
                                  contracts=str(rnd.randint(1, 99)))
                              for isin in ("A", "B", "C") for day in range(days)] + [bar("ONE", 3, 60 * scale)])


def test_forecast_covers_every_instrument(spark, tmp_dir):
    out = {r["isin"]: r for r in next_bar_forecast(random_bars(spark), tmp_dir).collect()}
    assert sorted(out) == ["A", "B", "C", "ONE"] and all(r["forecast"] is not None for r in out.values())
    assert out["A"]["gmt_datetime"] == dt.datetime(2024, 4, 9, 10)
    assert read_model_table(spark, f"{tmp_dir}/model_table").count() == 1


def test_forecast_of_equal_labels_and_without_training_bars(spark, tmp_dir):
    flat = bars_table(spark, [bar("A", day, 4, contracts=str(day)) for day in range(9)] + [bar("B", 1, 4, contracts="x")])
    out = {r["isin"]: r["forecast"] for r in next_bar_forecast(flat, tmp_dir).collect()}
    assert out["A"] == pytest.approx(0.75) and out["B"] is None  # (4 - 1) / 4; B's count can't be read
    single = next_bar_forecast(bars_table(spark, [bar("A", 1, 4)]), f"{tmp_dir}/single").collect()
    assert [r["forecast"] for r in single] == [None]


def test_retraining_promotes_only_better_models(spark, tmp_dir):
    bars = random_bars(spark)
    report = monthly_retraining(bars, tmp_dir).orderBy("month").collect()
    assert [r["month"].month for r in report] == [2, 3, 4]
    assert report[0]["current_rmse"] is None and report[0]["train_rows"] == 3 * 30
    for r in report:
        assert r["promoted"] == (r["current_rmse"] is None or r["new_rmse"] < r["current_rmse"])
    assert read_model_table(spark, f"{tmp_dir}/model_table").count() == 1
    later = bars.withColumn("endprice", F.when(F.col("date") >= "2024-03-01", F.lit("33")).otherwise(F.col("endprice")))
    changed = monthly_retraining(later, f"{tmp_dir}/changed").orderBy("month").collect()
    assert changed[1]["train_rmse"] == pytest.approx(report[1]["train_rmse"], rel=1e-9)
    assert monthly_retraining(bars_table(spark, []), f"{tmp_dir}/none").count() == 0
