"""The per-run metric summary against a plain Python summary of small hand-built series."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from featurelake.operators.runs import metric_summary

SCHEMA = StructType([
    StructField("run_id", StringType(), False), StructField("metric", StringType(), False),
    StructField("ts", TimestampType(), False), StructField("step", IntegerType(), False),
    StructField("value", DoubleType(), True)])

T0 = datetime(2024, 3, 1, 12, 0, 0)


def at(seconds: int) -> datetime:
    return T0 + timedelta(seconds=seconds)


def _rows():
    return [
        # out of order, a repeated row, NaN and NULL values
        ("r1", "loss", at(30), 3, 0.5), ("r1", "loss", at(10), 1, 2.0), ("r1", "loss", at(20), 2, 0.5),
        ("r1", "loss", at(20), 2, 0.5), ("r1", "loss", at(5), 0, float("nan")), ("r1", "loss", at(40), 4, None),
        # same time and step with different values: first takes the least, last the greatest
        ("r1", "accuracy", at(10), 1, 0.7), ("r1", "accuracy", at(10), 1, 0.6), ("r1", "accuracy", at(50), 5, 0.9),
        ("r1", "accuracy", at(50), 5, 0.95), ("r1", "accuracy", at(30), 3, -0.1),
        # the least value reached at two steps: the smaller step wins
        ("r2", "validation:rmse", at(10), 7, 1.0), ("r2", "validation:rmse", at(20), 3, 1.0),
        ("r2", "validation:rmse", at(30), 9, 4.0),
        # no valid value at all: the group stays, with empty summaries
        ("r3", "loss", at(10), 1, float("nan")), ("r3", "loss", at(20), 2, None),
    ]


def _brute(rows):
    out = {}
    for key in sorted({(r[0], r[1]) for r in rows}):
        pts = [(ts, step, v) for run, m, ts, step, v in rows
               if (run, m) == key and v is not None and not math.isnan(v)]
        if not pts:
            out[key] = (0, None, None, None, None, None, None, None)
            continue
        first, last = min(pts), max(pts)
        least = min((v, step) for _, step, v in pts)
        out[key] = (len(pts), first[0], first[2], last[0], last[2], least[0], least[1], max(v for *_, v in pts))
    return out


def test_metric_summary_matches_brute_force(spark):
    rows = _rows()
    got = metric_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    summary = {(r["run_id"], r["metric"]): (r["valid_points"], r["first_ts"], r["first_value"], r["last_ts"],
                                            r["last_value"], r["min_value"], r["min_step"], r["max_value"])
               for r in got}
    assert len(got) == len(summary)
    assert summary == _brute(rows)
    assert summary[("r1", "accuracy")][2] == 0.6 and summary[("r1", "accuracy")][4] == 0.95
    assert summary[("r2", "validation:rmse")][6] == 3
