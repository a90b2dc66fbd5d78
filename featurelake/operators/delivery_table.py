"""A keyed table that grows by deliveries without being rewritten.

Each delivery is stored as a run of its own; reading merges the runs, and the
greatest row of each key counts.  So that reading stays cheap, eight runs are
merged into one, eight of those into the next larger one, and so on: after n
deliveries there are as many runs as the base-8 digits of n add up to, and a
row has been rewritten once per digit.

Which runs count follows from the number of deliveries alone.  That number is
written last, so a merge that breaks off leaves the table as it was, and the
next one replaces what it has left.  Runs that were merged into larger ones
stay in the folder until a clean-up of the storage removes them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED_AT_ONCE = 8


def live_runs(deliveries: int) -> list[str]:
    """The runs, named by first delivery and size, that hold the first ``deliveries`` deliveries."""
    size, first, runs = 1, 0, []
    while size * MERGED_AT_ONCE <= deliveries:
        size *= MERGED_AT_ONCE
    while first < deliveries:
        if first + size > deliveries:
            size //= MERGED_AT_ONCE
        else:
            runs.append(f"d{first}_{size}")
            first += size
    return runs


def _run_of(delivery: int, runs: Sequence[str]) -> str:
    for run in runs:
        first, size = map(int, run[1:].split("_"))
        if first <= delivery < first + size:
            return run
    raise ValueError(f"no run holds delivery {delivery}")


@dataclass(frozen=True)
class DeliveryTable:
    """The table at ``path`` with one row per ``key``: the one that is greatest by ``order``, then by its other columns."""

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    order: tuple[str, ...] = ()

    def deliveries(self) -> DataFrame:
        """``delivery, number``: what has been merged, in order."""
        try:
            return self.spark.read.schema("delivery string, number long").parquet(os.path.join(self.path, "deliveries"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "delivery string, number long")

    def _runs(self, runs: Sequence[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.path, "runs", f"run={r}") for r in runs])

    def _greatest(self, rows: DataFrame, *more_keys: str) -> DataFrame:
        """One row per key; repeated keys are reduced on each partition before the shuffle."""
        keys = [*more_keys, *self.key]
        rest = [*self.order, *[c for c in rows.columns if c not in keys and c not in self.order]]
        best = rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("best"))
        return best.select(*[f"best.{c}" if c in rest else c for c in rows.columns])

    def read(self) -> DataFrame:
        """The current rows."""
        return self._greatest(self._runs(live_runs(self.deliveries().count())))

    def merge(self, rows: DataFrame, delivery: Column) -> None:
        """Merge ``rows``, each of the delivery (text) that ``delivery`` gives, in order of the deliveries' names.

        Any number of deliveries is merged in one pass, which leaves the same runs as merging them one by one.  To
        merge a delivery again changes no row of the table.
        """
        rows = rows.select(*self._runs([]).columns, delivery.alias("_delivery"))
        names = sorted(r[0] for r in rows.select("_delivery").distinct().collect())  # one per delivery
        before = self.deliveries().count()
        old, new = live_runs(before), live_runs(before + len(names))
        written = [run for run in new if run not in old]
        if not written:
            return
        numbered = [(name, before + k) for k, name in enumerate(names)]
        place = self.spark.createDataFrame([(name, _run_of(k, written)) for name, k in numbered],
                                           "_delivery string, run string")
        incoming = rows.join(F.broadcast(place), "_delivery").drop("_delivery")
        # what is merged away always lies in the first of the new runs
        merged_away = self._runs([run for run in old if run not in new]).withColumn("run", F.lit(written[0]))
        (self._greatest(incoming.unionByName(merged_away), "run").hint("rebalance", "run")
         .write.partitionBy("run").option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .parquet(os.path.join(self.path, "runs")))
        (self.spark.createDataFrame(numbered, "delivery string, number long").coalesce(1)
         .write.mode("append").parquet(os.path.join(self.path, "deliveries")))
