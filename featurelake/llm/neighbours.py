"""Approximate nearest neighbours by inner product, with a permutation index.

Every vector is described by the order of its nearest pivots: vectors that see
the same pivots in the same order lie close together.  The index is dealt into
blocks.  In each block, a vector is posted in the inverted file of each of its
pivots together with the pivot's place.  A query reads the files of its own
pivots and adds up how well the places agree, which ranks the block's vectors
by the footrule distance of the two orders.  The best share of them is ranked
again by the exact inner product.

Largest inner product isn't a distance, so vectors get one more component that
gives all of them the same length, and queries get a zero there.  Then the
nearest vector is the one with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.vectors import as_lists, as_matrix, common_length, finite_vectors
from featurelake.session import stage

#: Pivots of the index: the different vectors with the least hashes, so at most this many are fitted on.
PIVOTS = 512
#: Pivots in a vector's order.
NEAREST = 64
#: Share of a block's vectors that is ranked by the exact inner product.
SHARE = 0.08
QUERIES_PER_BLOCK = 8_192
VECTORS_PER_BLOCK = 65_536
#: Smaller tables are still dealt into this many blocks, so that several tasks search them.
LEAST_BLOCKS = 16

RESULT = "query_id long, rank int, vec_id long, score double"


def choose_pivots(rows: DataFrame, n_pivots: int) -> np.ndarray:
    """The ``n_pivots`` different vectors with the least hashes."""
    hashed = F.xxhash64("vector")
    least = [r[0] for r in rows.select(hashed.alias("h")).distinct().orderBy("h").limit(n_pivots).collect()]
    found = rows.filter(hashed.isin(least)).groupBy(hashed.alias("h")).agg(F.first("vector").alias("vector"))
    return np.array([r["vector"] for r in found.orderBy("h").collect()])


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    away = -(vectors @ pivots.T)
    near = np.argpartition(away, nearest - 1, axis=1)[:, :nearest] if nearest < len(pivots) else np.tile(
        np.arange(len(pivots)), (len(vectors), 1))
    inner = np.argsort(np.take_along_axis(away, near, 1), axis=1, kind="stable")
    return np.take_along_axis(near, inner, 1).astype(np.int16)


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that brings them to the length ``longest``."""
    missing = np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0.0)
    return np.column_stack([vectors, np.sqrt(missing)])


def _ordered(pivots: np.ndarray, longest: float, nearest: int, queries: bool) -> Callable:
    """A step that adds the pivot order to (vec_id, vector)."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = as_matrix(batch.column(1))
                known = np.column_stack([vectors, np.zeros(len(vectors))]) if queries else _lengthened(vectors, longest)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), as_lists(pivot_orders(known, pivots, nearest))],
                    ["vec_id", "vector", "near"])
    return step


def _usable(length: int) -> Callable:
    """A step that passes on (vec_id, vector, is_query) where the vector is finite and not zero, with its length."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, vectors = finite_vectors(batch.column(1), length)
            norms = np.sqrt((vectors ** 2).sum(axis=1))
            kept = batch.filter(pa.array(good)).filter(pa.array(norms > 0))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(norms[norms > 0])],
                ["vec_id", "vector", "is_query", "norm"])
    return step


class InvertedFiles:
    """The permutation index of one block: for each pivot, who sees it and how near."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.size, self.depth = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.members, places = np.divmod(by_pivot, self.depth)
        self.weights = self.depth - places
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """How well each member's order agrees with ``order``.

        Footrule distance, with absent pivots at place ``depth``, is a constant minus twice this sum over the shared
        pivots of ``depth`` less the greater of the two places.
        """
        spans = [slice(self.starts[p], self.starts[p + 1]) for p in order]
        own = np.repeat(self.depth - np.arange(len(order)), [s.stop - s.start for s in spans])
        shared = np.minimum(own, np.concatenate([self.weights[s] for s in spans]))
        return np.bincount(np.concatenate([self.members[s] for s in spans]), shared, self.size)


def _fewer_copies(vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions without those vectors that equal k + 1 or more earlier ones: no query can have them among its k."""
    as_bytes = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    group = np.unique(as_bytes, return_inverse=True)[1]
    order = np.argsort(group, kind="stable")
    first = np.searchsorted(group[order], group[order])
    return np.sort(order[np.arange(len(order)) - first <= k])


def _searched(k: int, n_pivots: int, share: float) -> Callable:
    """A step that finds the k nearest members of an index block for each query of a query block."""
    def step(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and members.num_rows:
            members = members.sort_by("vec_id")
            ids, vectors = members["vec_id"].to_numpy(), as_matrix(members["vector"])
            kept = _fewer_copies(vectors, k)
            ids, vectors = ids[kept], vectors[kept]
            files = InvertedFiles(as_matrix(members["near"])[kept], n_pivots)
            reranked = min(len(ids), max(10 * k, int(np.ceil(share * len(ids)))) + 1)
            lower_first = np.arange(len(ids)) / (len(ids) + 1.0)  # ties go to the lower id
            for query, vector, order in zip(queries["vec_id"].to_pylist(), as_matrix(queries["vector"]),
                                            as_matrix(queries["near"])):
                distance = lower_first - files.agreement(order)
                near = np.argpartition(distance, reranked - 1)[:reranked]
                near = near[ids[near] != query]
                # summed row by row in one order, so that equal vectors get equal scores
                score = (vectors[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))
    return step


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", n_pivots: int = PIVOTS, nearest: int = NEAREST,
                       share: float = SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows found with the largest inner product for each query row.

    ``is_query`` marks the queries among ``rows``; all rows but the query's own are searched.  Equal scores are ranked
    by id.  Rows take no part if their id is NULL, or if their vector is NULL, zero, has another length than most, or
    holds a NULL or non-finite component.  Repeated rows count once.  Without two usable rows the result is empty.

    Queries and index are searched block against block; the work grows with both.
    """
    length, kind = common_length(rows, vector_col), rows.schema[vector_col].dataType.simpleString()
    usable = stage(rows.filter(F.col(id_col).isNotNull())
                   .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
                   .mapInArrow(_usable(length), f"vec_id long, vector {kind}, is_query boolean, norm double"),
                   "usable-vectors")
    count, n_queries, longest = usable.agg(F.count("*"), F.count_if("is_query"), F.max("norm")).first()
    if not n_queries:
        return rows.sparkSession.createDataFrame([], RESULT)
    pivots = _lengthened(choose_pivots(usable, n_pivots), longest)
    nearest = min(nearest, len(pivots))

    query_blocks = -(-n_queries // QUERIES_PER_BLOCK)
    index_blocks = max(-(-count // VECTORS_PER_BLOCK), min(LEAST_BLOCKS, -(-count // 1_024)))
    schema = f"vec_id long, vector {kind}, near array<short>"

    def dealt(block: str, n_blocks: int, other: str, n_others: int, chosen: DataFrame, queries: bool) -> DataFrame:
        """Rows dealt into blocks, each sent to every block of the other side."""
        return (chosen.select("vec_id", "vector").mapInArrow(_ordered(pivots, longest, nearest, queries), schema)
                .withColumn(block, F.pmod(F.monotonically_increasing_id(), F.lit(n_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_others - 1)).cast("array<long>"))))

    queries = dealt("query_block", query_blocks, "index_block", index_blocks, usable.filter("is_query"), True)
    index = dealt("index_block", index_blocks, "query_block", query_blocks, usable, False)
    blocks = ["query_block", "index_block"]
    found = queries.groupBy(*blocks).cogroup(index.groupBy(*blocks)).applyInArrow(
        _searched(k, len(pivots), share), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
