"""Compress embeddings to one byte per part, with code books learned by k-means under adaptive bounds.

Vectors become integers and are cut into equal parts; each position of a part
has its own code book.  All distances and means are computed in whole numbers,
so the result depends neither on the order of the rows nor on the machine.

Most parts keep their entry from one round to the next.  To see that without
measuring all entries, each part stores its ``b`` closest entries in order, a
lower bound on its distance from each of them but the first, and one bound for
all others.  When entries move, bounds shrink by as much.  A part whose entry
is nearer than all bounds is settled; otherwise its stored entries are
measured exactly, and only if the outer bound doesn't rule the others out,
all are.  ``b`` shrinks to what a batch of rows has needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.vectors import as_lists, as_matrix, common_length, finite_vectors
from featurelake.operators.ranking import join_groups
from featurelake.session import stage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Closest entries stored with each part at first, and at least.
MOST_STORED, LEAST_STORED = 6, 2
#: Components are held within this range, so that all distances are exact in double precision.
LARGEST = 2 ** 20
#: Bounds are rounded down to multiples of this, which makes them compress well.
STEP = 0.125
_SAFE = 1e-6  # more than any rounding error of a distance


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component, with zeros at the end up to a multiple of PARTS components."""
    whole = np.clip(np.floor(SCALE * vectors), -LARGEST, LARGEST)
    return np.pad(whole, ((0, 0), (0, -vectors.shape[1] % PARTS)))


class Closest:
    """The closest entries of each part of some rows, and bounds on the distance from the others.

    ``near`` (rows, parts, b): entries, nearest first.  ``bounds`` (rows, parts, b): lower bounds for the second to the
    last of them, then for all other entries.
    """

    def __init__(self, near: np.ndarray, bounds: np.ndarray):
        self.near, self.bounds = near, bounds

    @classmethod
    def measured(cls, parts: np.ndarray, books: np.ndarray, b: int) -> Closest:
        """Measure every entry."""
        near = np.zeros((*parts.shape[:2], b), dtype=np.int64)
        bounds = np.zeros(near.shape)
        for p in range(parts.shape[1]):
            near[:, p], bounds[:, p] = _all_measured(parts[:, p], books[p], b)
        return cls(near, bounds)

    def follow(self, parts: np.ndarray, books: np.ndarray, moved: np.ndarray) -> int:
        """Bring everything up to date after each entry has moved by ``moved``; returns the greatest place needed."""
        needed, b = 0, self.near.shape[2]
        for p in range(parts.shape[1]):
            part, near, bounds = parts[:, p], self.near[:, p], self.bounds[:, p]
            bounds[:, :-1] -= moved[p][near[:, 1:]]
            bounds[:, -1] -= moved[p].max()
            own = np.sqrt(((part - books[p][near[:, 0]]) ** 2).sum(axis=1))
            unsure = np.flatnonzero(own + _SAFE >= bounds.min(axis=1))
            if not len(unsure):
                continue
            exact = ((part[unsure, None] - books[p][near[unsure]]) ** 2).sum(axis=2)
            order = np.lexsort((near[unsure], exact))
            reach = np.sqrt(np.take_along_axis(exact, order, 1))
            inside = reach[:, 0] + _SAFE < bounds[unsure, -1]
            settled, order = unsure[inside], order[inside]
            if len(settled):
                needed = max(needed, int(order[:, 0].max()))
                near[settled] = np.take_along_axis(near[settled], order, 1)
                bounds[settled, :-1] = reach[inside][:, 1:]
            others = unsure[~inside]
            near[others], bounds[others] = _all_measured(part[others], books[p], b)
        return needed

    def shrink(self, b: int) -> None:
        """Store only the ``b`` closest entries; the bounds of the others go into the last one."""
        if b < self.near.shape[2]:
            last = self.bounds[:, :, b - 1:].min(axis=2)
            self.near, self.bounds = self.near[:, :, :b], self.bounds[:, :, :b].copy()
            self.bounds[:, :, -1] = last


def _all_measured(part: np.ndarray, book: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``b`` nearest entries (lower number first in a tie), and the distances of the next ``b``."""
    squares = (part ** 2).sum(axis=1)[:, None] - 2 * part @ book.T + (book ** 2).sum(axis=1)  # whole numbers: exact
    order = np.argsort(squares, axis=1, kind="stable")[:, :b + 1]
    reach = np.sqrt(np.take_along_axis(squares, order, 1))
    if len(book) <= b:  # no entry is left outside
        reach = np.column_stack([reach, np.full((len(part), b + 1 - len(book)), np.inf)])
        order = np.column_stack([order, np.repeat(order[:, -1:], b + 1 - len(book), axis=1)])
    return order[:, :b], reach[:, 1:]


def _integers(length: int) -> Callable:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, vectors = finite_vectors(batch.column(2), length)
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1),
                                              as_lists(to_integers(vectors).astype(np.int32))],
                                             ["vec_id", "label", "vector"])
    return step


def _cut(column: pa.Array) -> np.ndarray:
    whole = as_matrix(column).astype(np.float64)
    return whole.reshape(len(whole), PARTS, -1)


def _assigned(books: np.ndarray, moved: np.ndarray | None) -> Callable:
    """A step that gives (vec_id, label, vector[, near, bounds]) their closest entries of ``books``."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if moved is None:
                groups = [batch] if batch.num_rows else []
            else:  # rows may come from batches that stored different numbers of entries
                sizes = batch.column(3).value_lengths().to_numpy()
                groups = [batch.filter(pa.array(sizes == size)) for size in np.unique(sizes)]
            for rows in groups:
                parts = _cut(rows.column(2))
                if moved is None:
                    state = Closest.measured(parts, books, MOST_STORED)
                else:
                    shape = (len(parts), PARTS, -1)
                    state = Closest(as_matrix(rows.column(3)).reshape(shape), as_matrix(rows.column(4)).reshape(shape))
                    state.shrink(max(LEAST_STORED, 1 + state.follow(parts, books, moved)))
                error = ((parts - books[np.arange(PARTS), state.near[:, :, 0]]) ** 2).sum(axis=(1, 2))
                bounds = np.floor(state.bounds / STEP) * STEP
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], as_lists(state.near.astype(np.int8).reshape(len(parts), -1)),
                     as_lists(bounds.astype(np.float32).reshape(len(parts), -1)), pa.array(error.astype(np.int64))],
                    ["vec_id", "label", "vector", "near", "bounds", "error"])
    return step


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vector, near) to sums and counts per part position and entry, one set for each task."""
    total = None
    for batch in batches:
        if batch.num_rows:
            parts, near = _cut(batch.column(0)), as_matrix(batch.column(1)).reshape(batch.num_rows, PARTS, -1)[:, :, 0]
            slot = (near + np.arange(PARTS) * ENTRIES).ravel()
            columns = [None, *parts.reshape(len(slot), -1).T]  # no weights: the count
            sums = np.stack([np.bincount(slot, c, PARTS * ENTRIES) for c in columns], axis=1).astype(np.int64)
            total = sums if total is None else total + sums
    if total is not None:
        slot, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(slot.ravel()), pa.array(place.ravel()), pa.array(total.ravel())],
                                         ["slot", "place", "total"])


def _new_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its parts, rounded down; unused entries stay."""
    sums = np.zeros((PARTS * ENTRIES, books.shape[2] + 1), dtype=np.int64)
    # a fixed number of rows: parts x entries x (components + 1)
    for slot, place, total in (assigned.select("vector", "near").mapInArrow(_summed, "slot long, place long, total long")
                               .groupBy("slot", "place").agg(F.sum("total")).collect()):
        sums[slot, place] = total
    sums = sums.reshape(PARTS, ENTRIES, -1)[:, :books.shape[1]]
    used = sums[:, :, :1] > 0
    return np.where(used, sums[:, :, 1:] // np.maximum(sums[:, :, :1], 1), books).astype(np.float64)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            first = [row[::len(row) // PARTS] for row in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([bytes(f).hex() for f in first]),
                                              batch.column(3)], ["vec_id", "label", "code", "error"])


def encode_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(``vec_id, label, code, error``, code books): each row's entries and its squared distance from them.

    ``code`` holds two hexadecimal digits per part.  The code books (parts, entries, components) start from the rows
    with the least ids.  Rows are left out if their vector is NULL, has another length than most, or holds a NULL or
    non-finite component.  Components beyond +-4,096 count as that much.  Repeated rows count as often as they stand;
    a row without an id is coded, but comes last among the first entries.  An empty table gives an empty result.
    """
    length = common_length(rows, vector_col)
    kinds = f"vec_id long, label {rows.schema[label_col].dataType.simpleString()}, vector array<int>"
    whole = stage(rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                              F.col(vector_col).alias("vector")).mapInArrow(_integers(length), kinds), "whole-vectors")
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
    width = -(-length // PARTS)
    books = np.array([r["vector"] for r in first], dtype=np.float64).reshape(len(first), PARTS, width).swapaxes(0, 1)

    schema = f"{kinds}, near array<tinyint>, bounds array<float>, error long"
    assigned = whole.mapInArrow(_assigned(books, None), schema)
    for _ in range(rounds if first else 0):
        assigned = stage(assigned, "assigned-vectors")
        new = _new_books(assigned, books)
        moved = np.sqrt(((new - books) ** 2).sum(axis=2))
        books = new
        assigned = assigned.drop("error").mapInArrow(_assigned(books, moved), schema)
    coded = assigned.select("vec_id", "label", "near", "error").mapInArrow(
        _coded, f"{kinds.rsplit(',', 1)[0]}, code string, error long")
    return coded, books.astype(np.int64)


def code_report(rows: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for the rows of (vec_id, embedding, label) that are coded.

    ``label_error`` sums the errors of a label's rows, NULL if they exceed 64 bits, and the checksum is over the final
    components by part, entry and place.
    """
    coded, books = encode_vectors(rows)
    coded = stage(coded, "vector-codes")
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    per_label = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return join_groups(coded, per_label, ["label"]).select("vec_id", "code", "error", "label_error",
                                                           F.lit(checksum).alias("codebooks_sha256"))
