"""Shards of near-equal size that keep equal texts together, by longest-processing-time scheduling.

Groups of equal texts are sorted by size, and each goes to the shard with the
least load so far, which a heap yields.  Groups of one size are
interchangeable, so the schedule needs only the number of groups of each size:
n different sizes add up to at least n^2 / 2 bytes, which keeps their number
small.  The groups then find their shards by their places in the order of
sizes.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.operators.ranking import ordinal_rank
from featurelake.session import stage

ROWS_PER_SLICE = 250_000


def longest_first(sizes: list[tuple[int, int]], n_shards: int) -> list[list[int]]:
    """How many items each shard gets of each (size, count): largest items first, always to the least-loaded shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    dealt = []
    for size, count in sorted(sizes, reverse=True):
        given = [0] * n_shards
        if count > n_shards:
            # what lies more than one item below the level that all items would reach is certain, and dealt at once
            below, amount = 0, count * size
            for open_shards, (load, _) in enumerate(sorted(heap)):
                if load * open_shards - below >= amount:
                    break
                below += load
            else:
                open_shards = n_shards
            level = (below + amount) // open_shards - size
            for load, shard in heap:
                given[shard] = max(0, -((load - level) // size))
            heap = [(load + given[shard] * size, shard) for load, shard in heap]
            heapq.heapify(heap)
        for _ in range(count - sum(given)):
            load, shard = heap[0]
            given[shard] += 1
            heapq.heapreplace(heap, (load + size, shard))
        dealt.append(given)
    return dealt


def balanced_shards(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus one; ``slot`` numbers a shard's rows from 0 without gaps.  A NULL text
    counts as an empty one (size 1, checksum 0), and all texts without bytes form one group.  Repeated rows and
    rows without an id are rows like any other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest")), "shard-rows")
    n_rows = rows.count()

    groups = ordinal_rank(rows.groupBy("digest").agg(F.sum("size").alias("group_size")),
                          F.struct(-F.col("group_size"), "digest"))
    sizes = sorted(map(tuple, groups.groupBy("group_size").count().collect()), reverse=True)
    # the last place in the order of sizes that each shard takes of each size
    ends, last = [], 0
    for (size, _), given in zip(sizes, longest_first(sizes, n_shards)):
        places = list(accumulate(given, initial=last))[1:]
        ends.append((size, places))
        last = places[-1]
    schedule = spark.createDataFrame(ends, "group_size long, ends array<long>")
    shard = F.size(F.filter("ends", lambda end: end < F.col("rank")))
    placed = (rows.join(groups.join(schedule, "group_size").select("digest", shard.alias("shard")), "digest")
              .withColumn("slice", F.pmod(F.xxhash64("digest", "doc_id"), F.lit(1 + n_rows // ROWS_PER_SLICE))))

    # slots: number the rows inside hash slices, then add the rows of the earlier slices of the shard
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))
               .select("shard", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    inside = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "digest"))
    return (placed.withColumn("inside", inside).join(offsets, ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("inside") - 1).alias("slot")))
