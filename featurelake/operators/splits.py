"""Reproducible train / validation / test splits and scoring batches.

A row's random draw is ``u = first 32 bits of md5(seed ':' key) / 2^32``: it
depends only on the seed and the row's key, so assignments do not change with
partitioning, file order or the arrival of other rows.  Exact-size splits,
batches and chunks need global positions; they use
:func:`featurelake.operators.ranking.ordinal_rank`, which never gathers the
table into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.operators.ranking import ordinal_rank

SPLIT_NAMES = ("train", "validation", "test")


def key_text(*cols: str | Column) -> Column:
    """The text form of a (possibly compound) key: parts joined by ':'."""
    return F.concat_ws(":", *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def uniform_draw(seed: int | str, *key_cols: str | Column) -> Column:
    """A number in [0, 1) drawn from the seed and the key, the same on every engine run."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text(*key_cols)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_weighted(df: DataFrame, key_cols: Sequence[str], seed: int = 42,
                   weights: Sequence[float] = (0.6, 0.2, 0.2), names: Sequence[str] = SPLIT_NAMES,
                   out: str = "split") -> DataFrame:
    """Assign every row independently to one split with probability proportional to its weight."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = uniform_draw(seed, *key_cols)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def exact_quotas(n: int, percents: Sequence[float]) -> list[int]:
    """Split sizes ``floor(p / 100.0 * n)`` computed in double precision."""
    return [int(math.floor(p / 100.0 * n)) for p in percents]


def split_exact(df: DataFrame, key: str, seed: int = 42, percents: Sequence[float] = (70, 15, 15),
                names: Sequence[str] = SPLIT_NAMES, out: str = "split", remainder: str | None = None) -> DataFrame:
    """Split without replacement into exact sizes; rows left over by truncation are dropped.

    Rows are put in a seeded random order (by their draw, then key) and cut at
    the cumulative quotas.  ``key`` must be unique.  ``remainder`` names a
    split that takes the left-over rows instead.
    """
    n = df.count()
    quotas = exact_quotas(n, percents)
    ranked = ordinal_rank(df.withColumn("_u", uniform_draw(seed, key)),
                          F.struct(F.col("_u"), F.col(key)), rank_col="_pos")
    expr = F.lit(remainder).cast("string")
    edge = 0
    cases = []
    for q, name in zip(quotas, names):
        edge += q
        cases.append((edge, name))
    for edge, name in reversed(cases):
        expr = F.when(F.col("_pos") <= edge, F.lit(name)).otherwise(expr)
    return ranked.withColumn(out, expr).where(F.col(out).isNotNull()).drop("_u", "_pos")


def split_holdout(df: DataFrame, order_col: str, n: int = 5000, out: str = "role",
                  held: str = "validation", rest: str = "train") -> DataFrame:
    """The first ``n`` rows by ``order_col`` (unique) get ``held``; the others ``rest``."""
    first = df.select(order_col).orderBy(F.col(order_col).asc_nulls_first()).limit(n)
    last = first.agg(F.max(order_col)).first()[0]
    among = F.lit(n > 0) & (F.col(order_col).isNull() | (F.col(order_col) <= F.lit(last)))
    return df.withColumn(out, F.when(among, F.lit(held)).otherwise(F.lit(rest)))


def assign_batches(df: DataFrame, order_col: str, size: int = 100, batch_col: str = "batch",
                   rank_col: str = "rank") -> DataFrame:
    """Consecutive batches of ``size`` rows by ``order_col`` (unique); the last may be shorter."""
    ranked = ordinal_rank(df, F.struct(F.col(order_col)), rank_col=rank_col)
    return ranked.withColumn(batch_col, F.floor((F.col(rank_col) - 1) / F.lit(size)).cast("bigint"))


def assign_chunks(df: DataFrame, order_col: str, n: int = 4, chunk_col: str = "chunk") -> DataFrame:
    """``n`` consecutive near-equal chunks (1-based); the first ``N mod n`` hold one row more."""
    total = df.count()
    ranked = ordinal_rank(df, F.struct(F.col(order_col)), rank_col="_pos")
    base, extra = divmod(total, n)
    big_rows = extra * (base + 1)
    pos0 = F.col("_pos") - 1
    chunk = F.when(pos0 < big_rows, F.floor(pos0 / F.lit(base + 1)) + 1)
    if base > 0:
        chunk = chunk.otherwise(F.floor((pos0 - big_rows) / F.lit(base)) + 1 + extra)
    return ranked.withColumn(chunk_col, chunk.cast("int")).drop("_pos")
