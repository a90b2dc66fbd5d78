"""What each delivery of bars changes: the bars themselves, and the next-bar labels of bars delivered before.

A bar's label is the relative range of the instrument's next bar.  It changes
when that bar is corrected, or when a late bar moves in between.  Either way
the change comes from one delivered bar and concerns one bar: the nearest
earlier one that was there on that day.  So a single pass over an instrument's
bars in time order finds all changes of any number of delivery days.

Most bars arrive in order, many a day.  Inside such a stretch labels are plain
look-aheads, and only its first and last bars go through that pass; a busy
instrument's pass is therefore bounded by its delivery days and corrections,
not by its bars.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.functions.parsing import utc_day
from featurelake.operators.bar_quality import CURRENT_BAR_COLUMNS, current_bar_table
from featurelake.operators.delivery_table import DeliveryTable
from featurelake.operators.features import parse_bar_fields, relative_range
from featurelake.operators.versions import BAR_KEY, VERSION_VALUES
from featurelake.session import stage

#: The day of bars that were stored before.
STORED = -1
CHANGE_SCHEMA = "isin string, at long, day int, fresh boolean, old double, new double"
LABEL_SCHEMA = "isin string, gmt_datetime timestamp, day int, next_pct_change double"
REPORT_SCHEMA = ("delivery_day date, lines bigint, new_bars bigint, revised_bars bigint, filled_labels bigint, "
                 "revised_labels bigint, table_bars bigint")


class InstrumentPass:
    """Bars of one instrument in time order; ``changes`` collects (at, day, fresh, old label, new label)."""

    def __init__(self):
        self.changes: list[tuple] = []
        # (first day, time) of the bars that can be the nearest earlier one on some day: later bars have later days
        self.seen: list[tuple[int, int]] = []
        # new bars whose next bar hasn't come yet: [day, time, label known, the old bar before it, own range]
        self.waiting: list[list] = []

    def add(self, at: int, days: list[int], ranges: list[float | None], labelled: bool) -> None:
        """A bar with its range after each day that changed it; ``labelled``: its first label is known already."""
        first = days[0]

        def range_on(day: int) -> float | None:
            return ranges[bisect_right(days, day) - 1]

        while self.waiting and self.waiting[-1][0] > first:
            day, new_bar, known, before, own = self.waiting.pop()
            if not known:
                self.changes.append((new_bar, day, True, None, range_on(day)))
            if before is not None:  # until that day, this bar was the next one
                self.changes.append((before, day, False, range_on(day - 1), own))
        if self.waiting and self.waiting[-1][0] == first and not self.waiting[-1][2]:
            self.changes.append((self.waiting[-1][1], first, True, None, ranges[0]))
            self.waiting[-1][2] = True
        for k, day in enumerate(days):
            if day == STORED:
                continue
            place = bisect_right(self.seen, day, key=lambda bar: bar[0]) - 1
            before = self.seen[place][1] if place >= 0 and self.seen[place][0] < day else None
            if k == 0:
                self.waiting.append([day, at, labelled, before, ranges[0]])
            elif before is not None:
                self.changes.append((before, day, False, ranges[k - 1], ranges[k]))
        while self.seen and self.seen[-1][0] >= first:
            self.seen.pop()
        self.seen.append((first, at))

    def finish(self) -> None:
        """No bar follows."""
        self.changes += [(before, day, False, None, own) for day, _, _, before, own in self.waiting if before is not None]


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(isin, at, days, ranges, labelled), sorted, to label changes."""
    def rows(isin: str, changes: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.bool_(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([isin] * len(changes)), *[pa.array(c, t) for c, t in zip(zip(*changes), types)]],
            ["isin", "at", "day", "fresh", "old", "new"])

    current, state = None, InstrumentPass()
    for batch in batches:
        for isin, *bar in zip(*(c.to_pylist() for c in batch.columns)):
            if isin != current:
                state.finish()
                if state.changes:
                    yield rows(current, state.changes)
                current, state = isin, InstrumentPass()
            state.add(*bar)
        if state.changes:
            yield rows(current, state.changes)
            state.changes = []
    state.finish()
    if state.changes:
        yield rows(current, state.changes)


def label_changes(states: DataFrame) -> DataFrame:
    """Every label that a delivery day set or changed, for ``states`` (isin, gmt_datetime, day, pct_change).

    ``states`` has a row for each day that brought a bar, and one with the day ``STORED`` for a bar stored before.
    """
    bars = states.groupBy(*BAR_KEY).agg(F.sort_array(F.collect_list(F.struct("day", "pct_change"))).alias("states"))
    in_day = Window.partitionBy("isin", utc_day("gmt_datetime")).orderBy("gmt_datetime")
    first, once = F.col("states")[0], F.size("states") == 1
    same_next = F.coalesce(F.lead(first["day"]).over(in_day) == first["day"], F.lit(False))
    same_before = F.coalesce(F.lag(first["day"]).over(in_day) == first["day"], F.lit(False))
    calm = once & F.lag(once).over(in_day) & F.lead(once).over(in_day) & same_next & same_before
    bars = stage(bars.select("isin", F.unix_micros("gmt_datetime").alias("at"), F.col("states.day").alias("days"),
                             F.col("states.pct_change").alias("ranges"), same_next.alias("labelled"), calm.alias("calm"),
                             F.lead(first["pct_change"]).over(in_day).alias("following")), "bar-states")
    ahead = bars.filter((F.col("days")[0] != STORED) & F.col("labelled")).select(
        "isin", "at", F.col("days")[0].alias("day"), F.lit(True).alias("fresh"), F.lit(None).cast("double").alias("old"),
        F.col("following").alias("new"))
    found = (bars.filter(~F.coalesce("calm", F.lit(False))).select("isin", "at", "days", "ranges", "labelled")
             .repartition("isin").sortWithinPartitions("isin", "at").mapInArrow(_changes, CHANGE_SCHEMA))
    return ahead.unionByName(found).filter(~F.col("old").eqNullSafe(F.col("new")))


def label_table(spark: SparkSession, root: str) -> DeliveryTable:
    """The stored next-bar labels; a bar without a row has none."""
    return DeliveryTable(spark, os.path.join(root, "labels"), LABEL_SCHEMA, tuple(BAR_KEY), ("day",))


def merge_and_report(spark: SparkSession, root: str, bars: DataFrame) -> DataFrame:
    """Merge raw bars into the tables below ``root`` and return the report of all delivery days so far.

    The tables hold the current bars, their next-bar labels and the report.  Delivery days (UTC) must come in order
    and whole; days that were merged before are left out, so to merge one again changes nothing.  The bars are merged
    last: if a merge breaks off, the next one repeats it.
    """
    table, labels = current_bar_table(spark, os.path.join(root, "bars")), label_table(spark, root)
    report = DeliveryTable(spark, os.path.join(root, "report"), REPORT_SCHEMA, ("delivery_day",))
    day = F.unix_date(utc_day("received_at"))
    latest = table.deliveries().agg(F.max(F.unix_date(F.col("delivery").cast("date")))).first()[0]
    parsed = relative_range(parse_bar_fields(bars)).withColumn("day", day)
    fresh = parsed if latest is None else parsed.filter(F.col("day") > latest)
    lines = fresh.groupBy("day").agg(F.count("*").alias("lines"))

    delivered = fresh.filter(F.col("isin").isNotNull() & F.col("gmt_datetime").isNotNull())
    kept = ["received_at", "file_path", "line_no", "pct_change", *VERSION_VALUES]
    last = delivered.groupBy(*BAR_KEY, "day").agg(F.max(F.struct(*kept)).alias("last"))
    last = stage(last.select(*BAR_KEY, "day", "last.*"), "delivered-bars")
    states = last.unionByName(relative_range(table.read()).select(*BAR_KEY, F.lit(STORED).alias("day"), *kept))
    changes = stage(label_changes(states), "label-changes")

    in_time, values = Window.partitionBy(*BAR_KEY).orderBy("day"), F.struct(*VERSION_VALUES)
    per_bar = states.select("day", F.lag("day").over(in_time).isNull().alias("added"),
                            F.lag(values).over(in_time).eqNullSafe(values).alias("same")).filter(F.col("day") != STORED)
    bar_counts = per_bar.groupBy("day").agg(F.count_if("added").alias("new_bars"),
                                            F.count_if(~F.col("added") & ~F.col("same")).alias("revised_bars"))
    label_counts = changes.filter(~F.col("fresh")).groupBy("day").agg(
        F.count_if(F.col("old").isNull()).alias("filled_labels"), F.count_if(F.col("old").isNotNull()).alias("revised_labels"))
    stored = report.read().agg(F.coalesce(F.max("table_bars"), F.lit(0))).first()[0]
    # one row per delivery day
    so_far = F.sum("new_bars").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)) + stored
    daily = (lines.join(bar_counts, "day", "left").join(label_counts, "day", "left").fillna(0)
             .withColumn("table_bars", so_far).withColumn("delivery_day", F.date_from_unix_date("day")).drop("day"))

    name = F.date_from_unix_date("day").cast("string")
    labels.merge(changes.select("isin", F.timestamp_micros("at").alias("gmt_datetime"), "day",
                                F.col("new").alias("next_pct_change")), name)
    report.merge(stage(daily, "daily-report"), F.col("delivery_day").cast("string"))
    table.merge(last.select(*CURRENT_BAR_COLUMNS, "day"), name)
    return report.read()
