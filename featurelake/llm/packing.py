"""Pack tokenized documents into fixed-length training rows by best-fit decreasing.

Documents are cut into pieces of at most ``row_tokens`` ids; nothing is cut
off or left out.  Pieces are sorted by length and each goes to the open row
with the least room that still takes it.  A segment tree over room sizes
finds that row in O(log row_tokens) steps however many rows are open.
Each task packs the pieces of its own input in blocks of bounded size, so no
shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurelake.llm.tokenizer import END_OF_DOCUMENT, Tokenizer

ROW_TOKENS = 2_048
BLOCK_TOKENS = 4_000_000

SCHEMA = ("token_ids binary, n_tokens int, cu_seqlens array<int>, position_ids binary, doc_ids array<long>, "
          "doc_offsets array<long>")


class RoomTree:
    """Open rows by the room they have left; a segment tree finds the least sufficient room."""

    def __init__(self, row_tokens: int):
        self.leaves = 1 << row_tokens.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node:
            self.filled[node] += 1
            node >>= 1

    def take(self, length: int) -> int | None:
        """Remove and return a row with the least room of at least ``length``; None if there is none."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        row = self.rows[node - self.leaves].pop()
        while node:
            self.filled[node] -= 1
            node >>= 1
        return row


def best_fit_decreasing(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """The pieces of each row, as positions in ``lengths``; every length must be from 1 to ``row_tokens``."""
    tree, rows, room = RoomTree(row_tokens), [], []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        row = tree.take(lengths[piece])
        if row is None:
            row = len(rows)
            rows.append([])
            room.append(row_tokens)
        rows[row].append(piece)
        room[row] -= lengths[piece]
        if room[row]:
            tree.add(room[row], row)
    return rows


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, row_tokens: int = ROW_TOKENS,
                   separator: int = END_OF_DOCUMENT, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Rows of ``row_tokens`` ids made from all of ``docs`` (doc_id, text).

    * ``token_ids``: little-endian unsigned 16-bit ids (a row of the id matrix), filled up with the separator;
      ``n_tokens`` of them are real.
    * ``cu_seqlens``: where each piece starts, and the end of the last one.
    * ``position_ids``: unsigned 16-bit positions, which start from 0 in each piece (and in the filling).
    * ``doc_ids``, ``doc_offsets``: each piece's document and its first token's place in that document.

    Every document ends with the separator, so NULL and empty texts yield that one id.  Repeated rows and rows
    without an id are packed like any other; an empty table gives no rows; other columns are ignored.
    """
    if not 0 < row_tokens <= 65_536:
        raise ValueError("row_tokens must be from 1 to 65536, to fit 16-bit positions")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer.ranks)
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    steps = np.arange(row_tokens, dtype="<u2")

    def pack(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        made = []
        for row in best_fit_decreasing([len(ids) for _, _, ids in pieces], row_tokens):
            ids = np.full(row_tokens, separator, dtype="<u2")
            places = steps.copy()
            ends = np.cumsum([0] + [len(pieces[p][2]) for p in row])
            for p, a, b in zip(row, ends, ends[1:]):
                ids[a:b] = pieces[p][2]
                places[a:b] = steps[:b - a]
            places[ends[-1]:] = steps[:row_tokens - ends[-1]]
            made.append((ids.tobytes(), int(ends[-1]), ends.astype("int32"), places.tobytes(),
                         [pieces[p][0] for p in row], [pieces[p][1] for p in row]))
        types = [pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for k in range(0, len(made), 1_000):
            columns = zip(*made[k:k + 1_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces, held = Tokenizer(shared.value).encode, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(text.as_py()) + [separator], dtype="<u2")
                pieces += [(doc_id, k, ids[k:k + row_tokens]) for k in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= block_tokens:
                    yield from pack(pieces)
                    pieces, held = [], 0
        yield from pack(pieces)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(step, SCHEMA)
