"""Tables that grow by deliveries, and the report of what each delivery changes, on made-up bars."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from featurelake.operators.delivery_table import DeliveryTable, live_runs
from featurelake.operators.label_revisions import label_table, merge_and_report

BAR_SCHEMA = ("file_path string, line_no int, marketsegment string, isin string, securitytype string, "
              "startprice string, maxprice string, minprice string, endprice string, numberofcontracts string, "
              "numberoftrades string, date string, time string, received_at timestamp")
START = dt.datetime(2024, 3, 1)


def test_runs_hold_every_delivery_once_and_stay_few():
    for count in range(600):
        held = []
        for run in live_runs(count):
            first, size = map(int, run[1:].split("_"))
            held += range(first, first + size)
        assert held == list(range(count)) and len(live_runs(count)) <= 7 * 4


def test_merging_one_by_one_equals_one_merge(spark, tmp_dir):
    draw = random.Random(1)
    rows = [(f"{d:03d}", draw.randrange(40), d, draw.random()) for d in range(10) for _ in range(6)]
    deliveries = spark.createDataFrame(rows, "delivery string, k int, d int, v double")
    tables = [DeliveryTable(spark, f"{tmp_dir}/{name}", "k int, d int, v double", ("k",), ("d",)) for name in "ab"]
    assert tables[0].read().count() == 0
    tables[0].merge(deliveries, F.col("delivery"))
    for name in sorted({r[0] for r in rows}) + ["007"]:  # the last one again
        tables[1].merge(deliveries.filter(F.col("delivery") == name), F.col("delivery"))
    greatest = {}
    for _, k, d, v in rows:
        greatest[k] = max(greatest.get(k, (0, 0)), (d, v))
    for table in tables:
        assert {r.k: (r.d, r.v) for r in table.read().collect()} == greatest


def made_up_bars(seed: int) -> list[tuple]:
    """Bars of two instruments over some days, some late, corrected, repeated or without a range."""
    draw = random.Random(seed)
    rows = []
    for line in range(260):
        when = START + dt.timedelta(days=draw.randrange(8), hours=draw.randrange(9, 15))
        late = draw.choice([0, 0, 0, 0, 1, 2, 5])
        close = draw.choice(["2", "4", "5", "0"])
        rows.append((f"f{line}", line, "S", draw.choice(["A", "A", "B", None]), "T", "1", draw.choice(["3", "6"]), "1", close,
                     "1", "1", when.date().isoformat(), when.strftime("%H:%M"),
                     dt.datetime(when.year, when.month, when.day, 20) + dt.timedelta(days=late)))
    return rows


def plain_report(rows: list[tuple]) -> tuple[list[tuple], dict]:
    """Replay day by day over a dictionary."""
    def labels(table):
        out, order = {}, sorted(table)
        for bar, following in zip(order, order[1:] + [None]):
            same = following is not None and following[0] == bar[0]
            high, low, close = (float(table[following][k]) for k in (4, 5, 6)) if same else (0, 0, 0)
            out[bar] = (high - low) / close if close else None
        return out

    table, report = {}, []
    for day in sorted({r[13].date() for r in rows}):
        before, old = dict(table), labels(table)
        mine = [r for r in rows if r[13].date() == day]
        for r in sorted(mine, key=lambda r: (r[13], r[0], r[1])):
            if r[3] is not None:
                table[r[3], r[11], r[12]] = (r[2], r[4], r[5], "", r[6], r[7], r[8])
        new = labels(table)
        report.append((day, len(mine), len(table) - len(before), sum(table[k] != before[k] for k in before),
                       sum(old[k] is None and new[k] is not None for k in before),
                       sum(old[k] is not None and new[k] != old[k] for k in before), len(table)))
    return report, labels(table)


@pytest.mark.parametrize("seed", [1, 2])
def test_report_of_deliveries_equals_a_replay(spark, tmp_dir, seed):
    rows = made_up_bars(seed)
    report, labels = plain_report(rows)
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    found = merge_and_report(spark, f"{tmp_dir}/whole", bars)
    assert sorted(map(tuple, found.collect())) == report
    stored = {(r.isin, str(r.gmt_datetime.date()), r.gmt_datetime.strftime("%H:%M")): r.next_pct_change
              for r in label_table(spark, f"{tmp_dir}/whole").read().collect()}
    assert {k: v for k, v in stored.items() if v is not None} == {k: v for k, v in labels.items() if v is not None}
    if seed == 1:
        days = sorted({r[13] for r in rows})
        for first, last in [(0, 3), (3, 4), (2, 4), (4, len(days))]:  # the third merge repeats days
            step = merge_and_report(spark, f"{tmp_dir}/steps", bars.filter(F.col("received_at").isin(days[first:last])))
        assert sorted(map(tuple, step.collect())) == report
        assert sorted(map(tuple, label_table(spark, f"{tmp_dir}/steps").read().drop("day").dropna().collect())) == sorted(
            map(tuple, label_table(spark, f"{tmp_dir}/whole").read().drop("day").dropna().collect()))
