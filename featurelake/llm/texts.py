"""Helpers for steps that look at each different text once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 20


def sift(rows: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``content`` (hash) is surely not in ``wanted``, and all others.

    A few bits of the hashes decide.  That table of marks has at most ``MARKS`` rows, so it can always be broadcast; with
    many more texts wanted than marks, no row is surely absent.
    """
    marks = F.broadcast(wanted.select(F.pmod("content", F.lit(MARKS)).alias("mark")).distinct())
    marked = rows.withColumn("mark", F.pmod("content", F.lit(MARKS)))
    return (marked.join(marks, "mark", "left_anti").drop("mark"), marked.join(marks, "mark", "left_semi").drop("mark"))


def one_text_each(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``content, text`` once for each ``content`` (hash) of ``wanted`` found in ``texts`` (content, text).

    Most of the unwanted texts are sifted out before the join that shuffles texts.
    """
    sifted = sift(texts.select("content", "text"), wanted)[1].mapInArrow(_first_copies, "content long, text string")
    return (sifted.join(wanted.select("content").distinct(), "content", "left_semi")
            .groupBy("content").agg(F.first("text").alias("text")))


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass each content once per input split, so that the copies of one text don't all travel to one task."""
    seen: set[int] = set()
    for batch in batches:
        fresh = []
        for k, content in enumerate(batch.column(0).to_pylist()):
            if content not in seen:
                seen.add(content)
                fresh.append(k)
        if fresh:
            yield batch.take(pa.array(fresh, pa.int64()))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column (integers), cut so that rows with equal values stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        last = int(np.searchsorted(key, key[-1]))  # where the batch's last group starts
        if held:
            before = held[-1].column(0)[-1].as_py()
            if key[-1] == before:
                held.append(batch)
                continue
            cut = int(np.searchsorted(key, before, side="right"))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            batch, last = batch.slice(cut), last - cut
        if last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)
