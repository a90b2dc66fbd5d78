"""Global row positions without funnelling a table through one task.

``Window.orderBy`` without ``partitionBy`` moves every row into one partition.
Here Spark range-partitions the rows by the ordering and sorts each partition,
so positions follow from a row's place in its partition and the sizes of the
partitions before it (one row per partition).  The sorted rows are written
out first, because range boundaries come from a sample and a second run could
draw others.  Callers pass only the columns that they need back.

NULL sorts first.  The ordering must be total (no two rows with equal keys)
for positions to be reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.session import stage

# monotonically_increasing_id puts the partition above this bit and the row's place in it below.
_PLACE_BITS = 33


def _sorted_parts(df: DataFrame, key: Column, group_cols: Sequence[str]) -> DataFrame:
    """``df`` in the order of (groups, key), with each row's partition ``_part`` and 0-based place ``_at`` in it."""
    # ordering by expressions, not by a column made of them, keeps copies of the keys out of the shuffle
    placed = stage(df.repartitionByRange(*group_cols, key).sortWithinPartitions(*group_cols, key)
                   .withColumn("_id", F.monotonically_increasing_id()), "sorted")
    return placed.select(*df.columns, F.shiftright("_id", _PLACE_BITS).alias("_part"),
                         F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("_at"))


def join_groups(df: DataFrame, per_group: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``df`` with the other columns of ``per_group`` (one row per group); NULL groups match each other."""
    named = per_group.withColumnsRenamed({g: f"_group{i}" for i, g in enumerate(group_cols)})
    match = F.lit(True)
    for i, g in enumerate(group_cols):
        match = match & df[g].eqNullSafe(named[f"_group{i}"])
    return df.join(named, match).drop(*[f"_group{i}" for i in range(len(group_cols))])


def ordinal_rank(df: DataFrame, key: Column, group_cols: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row by ``key`` (within ``group_cols``).

    ``key`` must order rows totally within each group.
    """
    placed = _sorted_parts(df, key, group_cols)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = placed.join(offsets, "_part").withColumn(rank_col, F.col("_before") + F.col("_at") + 1)
    if group_cols:
        # a group's rows lie side by side, so its positions start after its first row's
        starts = ranked.groupBy(*group_cols).agg((F.min(rank_col) - 1).alias("_start"))
        ranked = join_groups(ranked, starts, group_cols).withColumn(rank_col, F.col(rank_col) - F.col("_start"))
    return ranked.select(*df.columns, rank_col)


def running_total(df: DataFrame, amount: str, key: Column, group_cols: Sequence[str], out: str,
                  total: str) -> DataFrame:
    """Add ``out``, the sum of ``amount`` up to and with each row by ``key`` in its group, and the group's ``total``."""
    placed = _sorted_parts(df, key, group_cols)
    group = Window.partitionBy(*group_cols)
    parts = placed.groupBy("_part", *group_cols).agg(F.sum(amount).alias("_sum")).select(
        "_part", *group_cols, F.sum("_sum").over(group).alias(total),
        F.coalesce(F.sum("_sum").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", *group_cols).orderBy("_at")
    summed = join_groups(placed.withColumn("_sum", F.sum(amount).over(within)), parts, ["_part", *group_cols])
    return summed.select(*df.columns, (F.col("_before") + F.col("_sum")).alias(out), total)


def running_totals(df: DataFrame, amounts: Sequence[str], key: Column) -> DataFrame:
    """Add ``<amount>_so_far`` for each of ``amounts``: its sum up to and with each row by ``key``, which must be unique."""
    placed = _sorted_parts(df, key, [])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = placed.groupBy("_part").agg(*[F.sum(a).alias(a) for a in amounts]).select(
        "_part", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_{a}") for a in amounts])
    within = Window.partitionBy("_part").orderBy("_at")
    return placed.join(parts, "_part").select(
        *df.columns, *[(F.col(f"_{a}") + F.sum(a).over(within)).alias(f"{a}_so_far") for a in amounts])


def preview(df: DataFrame, order: Sequence[Column], n: int = 20, offset: int = 0,
            position_col: str = "position") -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` in ``order`` (which should be total), with their 1-based position.

    Spark plans this as a top-k per partition and one small merge, so only
    ``offset + n`` rows per partition move, however large the table.
    """
    top = df.orderBy(*order).offset(offset).limit(n)
    # At most n rows remain, so a single-partition window is bounded.
    pos = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return top.select(pos.cast("bigint").alias(position_col), *df.columns)
