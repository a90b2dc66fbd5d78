"""Near-duplicate join on word shingles with Bayesian pruning of candidates.

1. Equal texts are joined into one node, so copies are never compared.
2. Every node gets MinHash values.  Nodes that agree on all values of a band
   are candidates: with 32 bands of 5 values, a pair of similarity 0.8 is
   missed with a chance of 3 in a million.
3. Candidates compare their MinHash values 32 at a time.  After each step the
   agreement so far gives a posterior probability that the similarity reaches
   the threshold; a pair for which it falls below the tolerance is dropped.
4. The Jaccard similarity of the remaining pairs is computed from their texts.
5. Links join nodes into classes.

A band shared by many nodes is cut into blocks, and tasks compare two blocks
each.  Tasks return a row per node, never per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.texts import one_text_each, whole_groups
from featurelake.llm.words import mix64, text_shingles
from featurelake.session import stage

THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, BAND_VALUES = 32, 5
N_VALUES = BANDS * BAND_VALUES
STEP = 32
BLOCK_NODES = 2_048

_SEEDS = mix64(np.arange(1, 2 * N_VALUES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:N_VALUES] | np.uint32(1), _SEEDS[N_VALUES:]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty set of shingles."""
    low = np.full(N_VALUES, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 256):
        np.minimum(low, (short[k:k + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    return low


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band, which also tells bands apart."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_VALUES).T:
        keys = mix64(keys ^ (column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)))
    return keys


def least_agreement(threshold: float, tolerance: float) -> list[int]:
    """After each step of ``STEP`` values, the least number of equal ones with which a pair stays.

    With a uniform prior, the posterior after m of n equal values is Beta(m + 1, n - m + 1), and its chance to exceed
    t is that of at most m successes in n + 1 draws with chance t.
    """
    least = []
    for n in range(STEP, N_VALUES + 1, STEP):
        chance = 0.0
        for m in range(n + 1):
            chance += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
            if chance >= tolerance:
                least.append(m)
                break
    return least


def _prune(threshold: float, tolerance: float):
    """Candidate rows (cell, band, block, node, values) to the rows of pairs that stay (cell, node, partners)."""
    least = least_agreement(threshold, tolerance)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            cell, band, block, node = (rows.column(c).to_numpy() for c in range(4))
            values = np.frombuffer(b"".join(rows.column(4).to_pylist()), dtype="<u4").reshape(-1, N_VALUES)
            crossing = rows.column(5).to_numpy(zero_copy_only=False)
            left, right = [], []
            for apart in range(1, len(cell)):
                a = np.flatnonzero(cell[apart:] == cell[:-apart])
                if not len(a):
                    break  # rows are sorted, so no cell has two rows that far apart
                b = a + apart
                keep = ~crossing[a] | (block[a] != block[b])
                a, b = a[keep], b[keep]
                equal = np.zeros(len(a), dtype=np.int64)
                for k, needed in enumerate(least):
                    part = slice(k * STEP, (k + 1) * STEP)
                    equal += (values[a, part] == values[b, part]).sum(axis=1)
                    keep = equal >= needed
                    a, b, equal = a[keep], b[keep], equal[keep]
                # a pair belongs to the first band in which it agrees, and to no other
                same = (values[a] == values[b]).reshape(len(a), BANDS, BAND_VALUES).all(axis=2)
                own = same.argmax(axis=1) == band[a]
                left.append(a[own])
                right.append(b[own])
            a = np.concatenate([*left, np.zeros(0, np.int64)]).astype(np.int64)
            b = np.concatenate([*right, np.zeros(0, np.int64)]).astype(np.int64)
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            used = np.unique(np.concatenate([a, b]))
            ends = np.searchsorted(a, used, side="right")
            starts = np.searchsorted(a, used)
            partners = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(ends - starts)]), pa.int32()), pa.array(node[b]))
            yield pa.RecordBatch.from_arrays([pa.array(cell[used]), pa.array(node[used]), partners],
                                             ["cell", "node", "partners"])

    return step


def _verify(threshold: float):
    """Rows (cell, node, partners, text) to (node, links, root): exact links, and the least node reached by them."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            cell, node = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            partners = rows.column(2).to_pylist()
            bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
            links, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))

            def find(i: int) -> int:
                while root[i] != i:
                    root[i] = root[root[i]]
                    i = root[i]
                return i

            for first, end in zip(bounds, bounds[1:]):
                sets = [text_shingles(text.as_py()) for text in rows.column(3)[int(first):int(end)]]
                sizes = np.array([len(s) for s in sets])
                _, codes = np.unique(np.concatenate(sets), return_inverse=True)
                codes = np.split(codes, np.cumsum(sizes)[:-1])
                place = {n: k for k, n in enumerate(node[first:end])}
                mark = np.zeros(int(sizes.sum()), dtype=bool)
                for k in range(end - first):
                    mark[codes[k]] = True
                    for other in map(place.get, partners[first + k]):
                        common = np.count_nonzero(mark[codes[other]])
                        if common >= threshold * (sizes[k] + sizes[other] - common):
                            links[[first + k, first + other]] += 1
                            a, b = find(first + k), find(first + other)
                            low, high = (a, b) if node[a] < node[b] else (b, a)
                            root[high] = low
                    mark[codes[k]] = False
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[linked]), pa.array(links[linked]),
                 pa.array(node[[find(i) for i in linked]] if len(linked) else node[:0])], ["node", "links", "root"])

    return step


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (node, root) that aren't the least of their component.

    Alternating star contractions: large stars move a node's greater neighbours to its least neighbour, small stars
    its lesser ones, until nothing changes.  Edges are written out after each round, so a lost executor costs one
    round at most.
    """
    now = stage(edges.selectExpr("greatest(node, root) a", "least(node, root) low").filter("a != low").distinct(),
                "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("low").alias("component"))
        before = state
        both = now.selectExpr("a u", "low v").union(now.selectExpr("low u", "a v"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = stage(both.filter("v > u").join(nearest, "u").selectExpr("v a", "m low").distinct(), "large-stars")
        nearest = large.groupBy("a").agg(F.min("low").alias("m"))
        now = stage(large.join(nearest, "a").selectExpr("if(low = m, a, low) a", "m low").distinct(), "small-stars")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row for each different text of ``docs`` (doc_id, text); NULL texts aren't listed.

    * ``content``: the text's 64-bit hash; ``first_id``: its least doc_id; ``n_rows``: the rows that hold it.
    * ``n_links``: how many other texts are at least ``threshold`` similar.
    * ``class_content``, ``class_id``: hash and doc_id of the first text among all that are linked to this one
      directly or through others (its own if there are none).

    Texts without words are linked to none; texts of fewer than five words have one shingle.
    """
    content = F.xxhash64("text")
    present = docs.filter("text is not null").select("doc_id", "text", content.alias("content"))
    texts = present.select("content", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values, keys = [], [], []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = text_shingles(text.as_py())
                if len(shingles):
                    low = minhash(shingles)
                    ids.append(node)
                    values.append(low.astype("<u4").tobytes())
                    keys.append(band_keys(low).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["node", "signature", "keys"])

    # copies have equal signatures; one each is left after this step
    signed = stage(texts.mapInArrow(sign, "node long, signature binary, keys array<long>")
                   .groupBy("node").agg(F.first("signature").alias("signature"), F.first("keys").alias("keys")),
                   "signatures")
    banded = signed.select("node", F.posexplode("keys").alias("band", "key"))
    blocks = (banded.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
              .select("key", (1 + F.floor(F.col("n") / BLOCK_NODES)).cast("int").alias("blocks")))
    cells = (banded.join(blocks, "key")
             .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
                     "band", "block", "node", (F.col("block") != F.col("other")).alias("crossing")))
    pairs = stage(cells.join(signed.select("node", "signature"), "node")
                  .select("cell", "band", "block", "node", "signature", "crossing")
                  .repartition("cell").sortWithinPartitions("cell", "node")
                  .mapInArrow(_prune(threshold, tolerance), "cell long, node long, partners array<long>"), "pairs")
    one_each = (one_text_each(texts, pairs.select(F.col("node").alias("content")))
                .withColumnRenamed("content", "node"))
    links = stage(pairs.join(one_each, "node").select("cell", "node", "partners", "text")
                  .repartition("cell").sortWithinPartitions("cell", "node")
                  .mapInArrow(_verify(threshold), "node long, links long, root long"), "links")

    nodes = stage(present.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")),
                  "texts")
    counted = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    linked = stage(counted.join(components(links), "node", "left")
                   .withColumn("component", F.coalesce("component", "node"))
                   .join(nodes.select(F.col("content").alias("node"), "first_id"), "node"), "linked")
    first = linked.groupBy("component").agg(F.min(F.struct("first_id", "node")).alias("first"))
    classes = linked.join(first, "component").select(F.col("node").alias("content"), "n_links", "first")
    # written out, so that a later join with all rows can split the rows of a text with very many copies
    return stage(nodes.join(classes, "content", "left").select(
        "content", "first_id", "n_rows", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("first").isNull(), F.col("content")).otherwise(F.col("first.node")).alias("class_content"),
        F.when(F.col("first").isNull(), F.col("first_id")).otherwise(F.col("first.first_id")).alias("class_id")),
        "text-classes")


def link_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, class_id, copy_id, n_links`` for every row of ``docs``.

    ``class_id`` is the least doc_id of the class of near-duplicates, ``copy_id`` that of the equal texts, and
    ``n_links`` counts the other texts that are at least ``threshold`` similar.  A NULL text is alone in its class.
    """
    found = near_duplicates(docs, threshold)
    return (docs.select("doc_id", F.xxhash64("text").alias("content"), F.col("text").isNull().alias("missing"))
            .join(found, "content", "left")
            .select("doc_id", F.when(F.col("missing"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.when(F.col("missing"), F.col("doc_id")).otherwise(F.col("first_id")).alias("copy_id"),
                    F.when(F.col("missing"), 0).otherwise(F.col("n_links")).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row left of each class of near-duplicates: that with the least doc_id.

    Rows with NULL texts all stay.  Of rows repeated in full, one stays.
    """
    kept = (near_duplicates(docs, threshold).filter("content = class_content")
            .select("content", "first_id", (F.col("n_rows") > 1).alias("copied")))
    row = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("content"))
    first = (row.filter("row.text is not null").join(kept, "content")
             .filter(F.col("row.doc_id").eqNullSafe(F.col("first_id"))))
    # only texts that occur more than once can have two rows with the same id
    single = first.filter("not copied").select("row").union(
        first.filter("copied").dropDuplicates(["content"]).select("row"))
    return single.union(row.filter("row.text is null").select("row")).select("row.*")
