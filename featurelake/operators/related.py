"""Which series move together: the partners of greatest correlation for each of many series.

Series are dealt into a few parts.  Each pair of parts meets in one task, which
compares them block by block with matrix products over their dates and keeps
only the best partners.  So a series is sent once per part, however many
series it is compared with.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.session import stage

#: Series compared at once.
SERIES_PER_BLOCK = 512
#: A task holds two parts; each value takes 12 bytes.
VALUES_PER_PART = 4_000_000
#: Parts that a smaller table is dealt into, if it has as many blocks, to give every core work.
SPREAD_PARTS = 16


class _Part:
    """The series of one part in the order of their names, and the best partners found for each so far."""

    def __init__(self, series: pa.Table, k: int):
        series = series.sort_by("name")
        self.names = series["name"].to_pylist()
        days, values = (series[c].combine_chunks() for c in ("days", "values"))
        self.days, self.values = days.flatten().to_numpy(), values.flatten().to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(days.value_lengths().to_numpy())]).astype(np.int64)
        shape = len(self.names), k
        # correlation, common dates and partner's name; missing partners have a correlation of minus infinity
        self.best = [np.full(shape, -np.inf), np.zeros(shape, np.int64), np.full(shape, None, object)]

    def blocks(self) -> list[slice]:
        return [slice(a, min(a + SERIES_PER_BLOCK, len(self.names))) for a in range(0, len(self.names), SERIES_PER_BLOCK)]

    def matrix(self, block: slice, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values (0 where missing) and presence, one row per series and one column per date."""
        starts = self.starts[block.start:block.stop + 1]
        row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        at = np.searchsorted(dates, self.days[starts[0]:starts[-1]])
        values, present = (np.zeros((len(starts) - 1, len(dates))) for _ in range(2))
        values[row, at], present[row, at] = self.values[starts[0]:starts[-1]], 1.0
        return values, present

    def keep(self, block: slice, correlation: np.ndarray, count: np.ndarray, partners: list[str]) -> None:
        """Take the best of ``partners``, which come after all earlier ones by name, so stable sorting settles ties."""
        k = self.best[0].shape[1]
        near = np.argsort(-correlation, axis=1, kind="stable")[:, :k]
        found = [np.take_along_axis(correlation, near, 1), np.take_along_axis(count, near, 1),
                 np.array(partners, object)[near]]
        both = [np.hstack([old[block], new]) for old, new in zip(self.best, found)]
        order = np.argsort(-both[0], axis=1, kind="stable")[:, :k]
        for old, new in zip(self.best, both):
            old[block] = np.take_along_axis(new, order, 1)

    def partners(self) -> pa.Table:
        row, place = np.nonzero(self.best[0] > -np.inf)
        correlation, count, partner = (b[row, place] for b in self.best)
        return pa.table({"name": pa.array([self.names[i] for i in row], pa.string()), "partner": pa.array(partner, pa.string()),
                         "common_days": count, "correlation": correlation})


def _correlations(left: tuple, right: tuple, min_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation (minus infinity where a pair doesn't count) and number of common dates, for all pairs of two blocks."""
    (x, has_x), (y, has_y) = left, right
    count = has_x @ has_y.T
    n = np.maximum(count, 1)
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    size_x, size_y = (x ** 2) @ has_y.T, has_x @ (y ** 2).T
    spread_x, spread_y = size_x - sum_x ** 2 / n, size_y - sum_y ** 2 / n
    usable = count >= min_common
    # rounding can hide or fake a tiny spread, so those pairs are looked at value by value
    for i, j in zip(*np.nonzero(usable & ((spread_x <= 1e-9 * size_x) | (spread_y <= 1e-9 * size_y)))):
        common = (has_x[i] * has_y[j]) > 0
        a, b = x[i, common], y[j, common]
        usable[i, j] = np.ptp(a) > 0 and np.ptp(b) > 0
        spread_x[i, j], spread_y[i, j] = a.var() * len(a), b.var() * len(b)
    with np.errstate(all="ignore"):
        both = np.clip((x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y), -1, 1).round(6)
    return np.where(usable, both, -np.inf), count.astype(np.int64)


def _compared(k: int, min_common: int) -> Callable:
    def step(key: tuple, series: pa.Table) -> pa.Table:
        first, second = (number.as_py() for number in key)
        left = _Part(series.filter(pc.field("part") == first), k)
        right = left if first == second else _Part(series.filter(pc.field("part") == second), k)
        dates = np.unique(np.concatenate([left.days, right.days]))
        for own in left.blocks():
            x = left.matrix(own, dates)
            for other in right.blocks():
                if left is right and other.start < own.start:
                    continue  # compared before, the other way round
                same = left is right and other == own
                correlation, count = _correlations(x, x if same else right.matrix(other, dates), min_common)
                if same:
                    np.fill_diagonal(correlation, -np.inf)
                left.keep(own, correlation, count, right.names[other])
                if not same:
                    right.keep(other, correlation.T, count.T, left.names[own])
        return left.partners() if left is right else pa.concat_tables([left.partners(), right.partners()])
    return step


def number_of_parts(series: int, values: int) -> int:
    """Into how many parts so many series with so many values in all are dealt."""
    return max(1, -(-values // VALUES_PER_PART), min(SPREAD_PARTS, -(-series // SERIES_PER_BLOCK)))


def related_series(values: DataFrame, name: str, k: int = 5, min_common: int = 20) -> DataFrame:
    """For each series of ``values`` (name, date, value), the ``k`` others with the greatest Pearson correlation.

    Correlations are over common dates, rounded to six decimals; ties go to the first partner by name.  A pair counts
    with ``min_common`` common dates or more, on which neither series is constant.  NULL values are left out.
    """
    middle = F.avg("value").over(Window.partitionBy(name))
    # a series has one value per date, so its lists are short
    series = (values.where(F.col("value").isNotNull() & F.col(name).isNotNull()).withColumn("value", F.col("value") - middle)
              .groupBy(F.col(name).alias("name")).agg(F.sort_array(F.collect_list(F.struct(
                  F.unix_date("date").alias("day"), "value"))).alias("points"))
              .where(F.size("points") >= min_common)
              .select("name", F.col("points.day").alias("days"), F.col("points.value").alias("values")))
    series = stage(series, "series")
    sizes = series.agg(F.count("*"), F.coalesce(F.sum(F.size("days")), F.lit(0))).first()
    parts = number_of_parts(*sizes)

    other = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))
    pairs = series.withColumn("part", F.pmod(F.xxhash64("name"), F.lit(parts))).withColumn("other", other)
    found = pairs.groupBy(F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")).applyInArrow(
        _compared(k, min_common), "name string, partner string, common_days long, correlation double")
    best = Window.partitionBy("name").orderBy(F.desc("correlation"), "partner")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("name").alias(name), "partner", "rank", "common_days", "correlation")
