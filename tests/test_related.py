"""Correlated series against a plain search, on made-up values."""

from __future__ import annotations

import datetime as dt

import numpy as np

from featurelake.operators import related


def test_partners_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(related, "SERIES_PER_BLOCK", 8)
    draw = np.random.default_rng(1)
    base = draw.normal(size=60)
    series = {}
    for k in range(30):
        days = draw.choice(60, int(draw.integers(5, 60)), replace=False)
        own = base * draw.uniform(-1, 1) + draw.normal(size=60) if k % 6 else np.full(60, 0.1)  # every sixth is constant
        series[f"s{k:02d}"] = {int(d): float(own[d]) * 1e-3 for d in days}
    series["s07"] = dict(series["s08"])
    rows = [(n, dt.date(2024, 1, 1) + dt.timedelta(days=d), v) for n, s in series.items() for d, v in s.items()]
    found = related.related_series(spark.createDataFrame(rows + [("s01", dt.date(2025, 1, 1), None)], "isin string, date date, value double"),
                                   "isin", k=3, min_common=10)
    expected = []
    for name, own in series.items():
        partners = []
        for other, values in series.items():
            common = sorted(set(own) & set(values))
            a, b = (np.array([s[d] for d in common]) for s in (own, values))
            if other != name and len(common) >= 10 and np.ptp(a) > 0 and np.ptp(b) > 0:
                partners.append((-round(float(np.corrcoef(a, b)[0, 1]), 6), other, len(common)))
        expected += [(name, other, rank, n, -c) for rank, (c, other, n) in enumerate(sorted(partners)[:3], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_series_are_not_sent_to_ever_more_tasks():
    few, many = related.number_of_parts(60_000, 12_000_000), related.number_of_parts(360_000, 72_000_000)
    assert few >= 12 and many <= 20  # each series is sent once per part


def test_any_dealing_into_parts_gives_the_same_partners(spark, monkeypatch):
    monkeypatch.setattr(related, "SERIES_PER_BLOCK", 7)
    draw = np.random.default_rng(2).integers(-3, 4, (40, 30)).astype(float)  # few different values, so there are ties
    rows = [(f"s{k}", dt.date(2024, 1, 1) + dt.timedelta(days=d), float(v)) for k, own in enumerate(draw) for d, v in enumerate(own)]
    values = spark.createDataFrame(rows, "isin string, date date, value double")
    found = []
    for size, spread in ((10_000, 1), (300, 16)):
        monkeypatch.setattr(related, "VALUES_PER_PART", size)
        monkeypatch.setattr(related, "SPREAD_PARTS", spread)
        found.append(sorted(map(tuple, related.related_series(values, "isin").collect())))
    assert len(found[0]) == 200 and found[0] == found[1]
