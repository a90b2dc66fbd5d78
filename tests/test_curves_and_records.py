"""Threshold curves, error trends, JSON replies with nulls and CSV records over several splits, on made-up rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest

from featurelake.operators.error_trend import add_dates, error_trend, summary_table
from featurelake.operators.metrics import threshold_curve
from featurelake.plans.responses import explode_json_predictions
from featurelake.sources.csv_records import scan_numbered_csv


def test_threshold_curve_equals_a_plain_search(spark):
    draw = random.Random(1)
    rows = [(round(draw.random(), 2), int(draw.random() < 0.3), draw.random() < 0.7) for _ in range(400)]
    curve = threshold_curve(spark.createDataFrame(rows, "score double, label int, train boolean"), 0.8).orderBy("position").collect()

    def measure(threshold, train):
        tp = sum(label for s, label, t in rows if t == train and s >= threshold)
        fp = sum(1 - label for s, label, t in rows if t == train and s >= threshold)
        positives = sum(label for _, label, t in rows if t == train)
        return tp, fp, positives - tp, tp / (tp + fp) if tp + fp else None, tp / positives

    assert [r.threshold for r in curve] == sorted({s for s, _, t in rows if t}, reverse=True)
    assert [r.position for r in curve] == list(range(1, len(curve) + 1))
    for r in curve:
        assert tuple(r)[2:7] == measure(r.threshold, True) and tuple(r)[7:9] == measure(r.threshold, False)[3:]
    best = max((r for r in curve if r.recall >= 0.8), key=lambda r: (r.precision, r.threshold))
    assert [r for r in curve if r.chosen] == [best]


def test_error_trend_adds_up_and_keeps_ranks(spark, tmp_dir):
    draw = random.Random(2)
    errors = {dt.date(2024, 1, d): [draw.expovariate(1) for _ in range(n)] for d, n in ((1, 5), (2, 4_000), (4, 1), (5, 3_000))}
    table = summary_table(spark, f"{tmp_dir}/summaries")
    for date, values in [*errors.items(), (dt.date(2024, 1, 2), [9.0] * 50)]:  # a date that is there already
        add_dates(table, spark.createDataFrame([(date, v) for v in values] + [(date, None)], "date date, error double"))
    past = []
    for r in error_trend(table).orderBy("date").collect():
        own = sorted(errors[r.date])
        past = sorted(past + own)
        for values, count, median in ((own, r.errors, r.mdape), (past, r.errors_to_date, r.mdape_to_date)):
            assert count == len(values)
            assert abs(values.index(median) + 1 - count / 2) <= max(1, 0.01 * count)


def test_a_null_costs_only_its_own_row(spark):
    replies = spark.createDataFrame([
        (1, "application/json;probs", "[[1.0,2.0],[3.0,null],null]"),
        (2, "application/json", '{"predictions": [{"score": null, "predicted_label": 1}, {"score": 0.5, "predicted_label": 0}]}'),
        (3, "application/json;probs", '[[1.0,"text"]]'), (4, "application/json", '{"predictions": [{"score": "text"}]}'),
    ], "batch_id long, content_type string, body string")
    rows = {(r.batch_id, r.position): (r.score, r.predicted_label, r.probabilities) for r in explode_json_predictions(replies).collect()}
    assert rows == {(1, 0): (None, None, [1.0, 2.0]), (1, 1): (None, None, [3.0, None]), (1, 2): (None, None, None),
                    (2, 0): (None, 1.0, None), (2, 1): (0.5, 0.0, None)}


@pytest.mark.parametrize("split_bytes", [700, 134_217_728])
def test_records_and_their_lines_dont_depend_on_splits(spark, tmp_path, split_bytes):
    draw = random.Random(3)
    expected = []
    for name in ("a b+c.csv", "d.csv"):
        out = io.StringIO(newline="")
        out.write("ts,line\n")
        line = 2
        for k in range(300):
            text = "".join(draw.choice(["x", "é", '"', "\n", ",", "\r\n", " "]) for _ in range(draw.choice([0, 3, 30, 900 if k % 50 == 0 else 5])))
            expected.append((name, line, str(k), text))
            csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n").writerow([k, text])
            line += text.count("\n") + 1
        (tmp_path / name).write_bytes(out.getvalue().encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = scan_numbered_csv(spark, str(tmp_path), ["ts", "line", "absent"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted((*row, None) for row in expected)
