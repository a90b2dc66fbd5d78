"""Next-bar features on small bar tables built here, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurelake.operators import features as feat
from featurelake.operators.features import bar_features, category_codebook, next_value_label

COLS = ["file_path", "line_no", "marketsegment", "isin", "securitytype", "startprice", "maxprice", "minprice",
        "endprice", "numberofcontracts", "numberoftrades", "date", "time"]


def bars_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in COLS))


SMALL = [
    ("f.csv", 2, "SEGA", "AA1", "FUT", "10", "12", "9", "10", "5", "2", "2018-08-15", "08:00"),
    ("f.csv", 3, "SEGA", "AA1", "FUT", "8", "9", "8", "8", "1", "1", "2018-08-16", "08:00"),
    ("f.csv", 4, "SEGA", "AA1", "FUT", "10", "11", "7", "8", "7", "3", "2018-08-15", "08:05"),
    ("f.csv", 5, "SEGB", "BB2", "OPT", "2", "2", "0", "0", "4", "2", "2018-08-15", "08:01"),
    ("f.csv", 6, "SEGB", "BB2", "OPT", "2", "2", "2", "2", "3", "1", "2018-08-15", "08:00"),
    ("f.csv", 7, "SEGB", "CC3", "OPT", "4", "5", "4", "4", "9", "4", "2018-08-15", "08:00"),
]


def test_worked_example(spark):
    out = {r["isin"] + r["gmt_datetime"].strftime(" %m-%d %H:%M"): r
           for r in bar_features(bars_df(spark, SMALL)).collect()}
    expect = {
        "AA1 08-15 08:00": (0.5, 0.3, 0.0, 0.0, 0.0),
        "AA1 08-15 08:05": (0.125, 0.5, 0.0, 0.0, 0.0),
        "AA1 08-16 08:00": (None, 0.125, 0.0, 0.0, 0.0),
        "BB2 08-15 08:00": (None, 0.0, 1.0, 1.0, 1.0),
        "BB2 08-15 08:01": (None, None, 1.0, 1.0, 1.0),
        "CC3 08-15 08:00": (None, 0.25, 1.0, 2.0, 1.0),
    }
    assert set(out) == set(expect)
    for key, (nxt, pct, seg, isin, typ) in expect.items():
        r = out[key]
        assert r["next_pct_change"] == (pytest.approx(nxt) if nxt is not None else None), key
        assert r["pct_change"] == (pytest.approx(pct) if pct is not None else None), key
        assert (r["marketsegment_category"], r["isin_category"], r["securitytype_category"]) == (seg, isin, typ)


def test_odd_rows_parse_to_null(spark):
    rows = [
        # made-up dirty lines: bad price, slash date, one-digit hour, NULL isin, zero close
        ("g.csv", 2, " SEGA", "AA1", "fut ", "n/a", "2", "1", "1", "5", "-1", "2018-08-15", "08:00:30"),
        ("g.csv", 3, "sega", None, "FUT", "1", "2", "1", "0", "", "2", "2018/08/15", "08:00"),
        ("g.csv", 4, "SEGA", None, "FUT", "1", "2", "1", "1", "x", "2", "2018-08-15", "8:05"),
    ]
    out = {r["line_no"]: r for r in bar_features(bars_df(spark, rows)).collect()}
    assert out[2]["startprice"] is None and out[2]["numberoftrades"] == -1
    assert out[2]["gmt_datetime"] == dt.datetime(2018, 8, 15, 8, 0, 30)
    assert out[3]["gmt_datetime"] is None and out[3]["pct_change"] is None and out[3]["numberofcontracts"] is None
    assert out[4]["gmt_datetime"] is None
    # NULL isin rows form one group: line 3 (time NULL, file g.csv line 3) comes before line 4.
    assert out[3]["next_pct_change"] == pytest.approx(1.0)
    assert out[4]["next_pct_change"] is None
    # Case and white space distinguish values; NULL gets the count of distinct non-NULL values.
    codes = {(r["column"], r["value"]): r["code"] for r in category_codebook(bars_df(spark, rows)).collect()}
    assert codes[("isin", None)] == 1.0
    assert codes[("marketsegment", " SEGA")] == 0.0 and codes[("marketsegment", "SEGA")] == 1.0


def test_lead_crosses_buckets_and_gaps(spark):
    """The bucketed lead equals a plain lead over the whole instrument, for any gap."""
    rows = []
    for i in range(60):
        day = 1 + (i * 7) % 28
        rows.append(("h.csv", i + 2, "S", "HOT" if i % 3 else None, "T", "1", str(2 + i), "1", "1", "1", "1",
                     f"2020-{1 + i // 28:02d}-{day:02d}", f"{i % 24:02d}:00"))
    df = bars_df(spark, rows)
    ranged = feat.relative_range(feat.parse_bar_fields(df))
    got = next_value_label(ranged, "pct_change", "isin", "gmt_datetime", ["file_path", "line_no"], "nxt",
                           bucket_seconds=3600)
    from pyspark.sql import Window
    w = Window.partitionBy("isin").orderBy(F.col("gmt_datetime").asc_nulls_first(), "file_path", "line_no")
    want = ranged.withColumn("nxt", F.lead("pct_change").over(w))
    assert sorted(got.select("line_no", "nxt").collect()) == sorted(want.select("line_no", "nxt").collect())


def test_window_plan_has_one_big_exchange(spark, sf001):
    """The label window shuffles the bar table once; no row-at-a-time Python UDF appears."""
    from featurelake.plans.bars import bar_features_job
    df = bar_features_job(spark, sf001)
    df.createOrReplaceTempView("plan_probe")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").first()[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The label window is partitioned by (instrument, day bucket), never by the instrument alone.
    assert "Window" in plan and "_gk" in plan


def test_current_bars_merge_by_day_equals_one_batch(spark, tmp_dir):
    from featurelake.operators.bar_quality import current_bar_table, current_bars, merge_deliveries

    rows = [
        ("d1/a.csv", 2, "S", "I1", "FUT", "1", "2", "1", "1.5", "1", "1", "2020-01-01", "08:00", "2020-01-01 20:00:00"),
        ("d1/a.csv", 3, "S", "I1", "FUT", "1", "2", "1", "1.6", "1", "1", "2020-01-01", "08:01", "2020-01-01 20:00:00"),
        # made-up correction delivered the next day, and a late bar delivered two days later
        ("d2/b.csv", 2, "S", "I1", "FUT", "1", "2", "1", "1.7", "1", "1", "2020-01-01", "08:00", "2020-01-02 20:00:00"),
        ("d3/c.csv", 2, "S", "I2", "OPT", "3", "4", "3", "3.5", "1", "1", "2020-01-01", "08:00", "2020-01-03 20:00:00"),
        ("d3/c.csv", 3, "S", None, "OPT", "3", "4", "3", "3.5", "1", "1", "2020-01-01", "08:00", "2020-01-03 20:00:00"),
    ]
    schema = ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in COLS) + ", received_at string"
    df = spark.createDataFrame(rows, schema).withColumn("received_at", F.to_timestamp("received_at"))
    days = [df.where(F.col("file_path").startswith(d)) for d in ("d1", "d2", "d3")]
    table = current_bar_table(spark, tmp_dir + "/current")
    for day in days + [days[1]]:
        merge_deliveries(table, day)
    merged = sorted(map(tuple, table.read().collect()))
    assert merged == sorted(map(tuple, current_bars(df).collect()))
    closes = {(r[0], r[1].strftime("%H:%M")): r[7] for r in merged}
    assert closes == {("I1", "08:00"): 1.7, ("I1", "08:01"): 1.6, ("I2", "08:00"): 3.5}


def test_scans_are_pruned_and_filtered(spark, sf001):
    from featurelake.plans.bars import weighted_split_job
    from featurelake.plans.digits import valid_digits

    def formatted(df):
        df.createOrReplaceTempView("plan_probe")
        return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").first()[0]

    assert "ReadSchema: struct<file_path:string,line_no:int>" in formatted(weighted_split_job(spark, sf001))
    assert "EqualTo(subset,test)" in formatted(valid_digits(spark, sf001, "test"))
