"""Remove byte strings that occur twice in a corpus, by merging Burrows-Wheeler transforms.

A string of ``WINDOW`` bytes that starts in two places is removed in both.
The steps:

1. Every start of a window is keyed by the least hash of the short strings in
   its window, so equal windows have equal keys wherever they stand.  A key
   whose short string stands in one place only has no repeated window.  The
   bytes around the other keys are cut out as pieces; equal pieces are kept
   once.
2. Pieces of one key meet in one task.  They are read in symbols of
   ``SYMBOL`` bytes and dealt to shards, and each shard's suffixes are sorted
   and transformed on their own.
3. The transforms are merged without sorting suffixes again: starting from
   the shards one after another, each round moves every suffix one symbol to
   the left and refines how the shards interleave.  After k rounds, suffixes
   are in order of their first k symbols, and blocks of suffixes share them.
   Blocks that still hold two suffixes after WINDOW / SYMBOL rounds are the
   repeated windows.

Keys with very many different pieces would fill a task; their windows are
counted one by one instead, with partial counts before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.texts import one_text_each, sift, whole_groups
from featurelake.llm.words import mix64, utf8
from featurelake.session import stage

WINDOW = 400
SYMBOL = 100
ANCHOR = 64
SHARDS = 4
#: Bytes of pieces merged at a time, unless one key has more.
MERGE_BYTES = 1_500_000
#: Keys with more different pieces than this have their windows counted one by one.
MAX_PIECES = 4_000

_BASE = 0x9E3779B97F4A7C15


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes at each place where so many are left."""
    grown, length, done = mix64(data.astype(np.uint64) + np.uint64(1)), 1, None
    covered = 0
    while size:
        if size & 1:  # put the next ``length`` bytes behind those covered so far
            if done is None:
                done = grown
            else:
                rest = grown[covered:]
                done = done[:len(rest)] * np.uint64(pow(_BASE, length, 2**64)) + rest[:len(done)]
            covered += length
        size >>= 1
        if size:
            if len(grown) <= length:
                return np.zeros(0, dtype=np.uint64)
            grown = grown[:-length] * np.uint64(pow(_BASE, length, 2**64)) + grown[length:]
            length *= 2
    return mix64(done)


def window_keys(anchors: np.ndarray) -> np.ndarray:
    """For each start of a window, the least hash of the anchors inside the window."""
    low, width, span = anchors, 1, WINDOW - ANCHOR + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = span - width
    return np.minimum(low[:len(low) - rest], low[rest:])


def suffix_order(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The suffixes of a shard in the order of their symbols, by prefix doubling.

    ``left``: bytes from each place to the end of its piece.  The last symbol of a piece is unique, so no two
    suffixes are equal.
    """
    rank, step, place = symbols.astype(np.int64), SYMBOL, np.arange(len(symbols))
    while True:
        after = np.where(left > step, rank[np.minimum(place + step, len(rank) - 1)], 0)
        distinct, rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)
        if len(distinct) == len(rank):
            return np.argsort(rank)
        step *= 2


def repeated_starts(pieces: list[bytes]) -> np.ndarray:
    """For the pieces one after another, each followed by one byte: whether a repeated window starts there."""
    data = np.frombuffer(b"".join(piece + b"\0" for piece in pieces), dtype=np.uint8)
    sizes = np.array([len(piece) + 1 for piece in pieces])
    ends = np.cumsum(sizes)
    place = np.arange(len(data))
    left = np.repeat(ends, sizes) - place
    first = place - np.repeat(ends - sizes, sizes)
    closing = left <= SYMBOL
    hashes = mix64(place.astype(np.uint64) + np.uint64(_BASE))  # unique, kept for the last symbol of a piece
    full = string_hashes(data, SYMBOL)
    hashes[:len(full)][~closing[:len(full)]] = full[~closing[:len(full)]]
    symbols = np.unique(hashes, return_inverse=True)[1].astype(np.int32)

    # the shards' own suffix orders
    cuts = np.unique(np.concatenate([[0], ends[np.searchsorted(ends, np.arange(1, SHARDS + 1) * len(data) // SHARDS)]]))
    shard = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint8), np.diff(cuts))
    suffixes = np.concatenate([a + suffix_order(symbols[a:b], left[a:b]) for a, b in zip(cuts, cuts[1:])])

    # the interleave: which shard the next suffix comes from
    interleave, block = shard.copy(), np.zeros(len(data), dtype=np.int32)
    last = np.flatnonzero(closing)
    merged = np.empty(len(data), dtype=np.int64)
    for _ in range(WINDOW // SYMBOL):
        merged[np.argsort(interleave, kind="stable")] = suffixes
        moves = first[merged] >= SYMBOL
        symbol = np.concatenate([symbols[last], symbols[merged[moves] - SYMBOL]])
        order = np.argsort(symbol, kind="stable")
        symbol = symbol[order]
        block = np.concatenate([np.zeros(len(last), dtype=np.int32), block[moves]])[order]
        interleave = np.concatenate([shard[last], interleave[moves]])[order]
        new = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        block = np.concatenate([[0], np.cumsum(new)]).astype(np.int32)
    merged[np.argsort(interleave, kind="stable")] = suffixes
    found = np.zeros(len(data), dtype=bool)
    found[merged[np.bincount(block)[block] > 1]] = True
    return found


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(content, text) to (key, content, start, stop, places): runs of window starts with one key.

    ``places``: how often the key's anchor stands in the run.  Text that repeats itself at a short distance, such as a
    doubled line, lies in a single run with several.
    """
    for batch in batches:
        parts = []
        for content, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = utf8(text.as_py())
            if len(data) >= WINDOW:
                anchors = string_hashes(data, ANCHOR)
                keys = window_keys(anchors)
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                stops = np.append(starts[1:], len(keys))
                places = [np.count_nonzero(anchors[a:b + WINDOW - ANCHOR] == key)
                          for a, b, key in zip(starts.tolist(), stops.tolist(), keys[starts])]
                parts.append((keys[starts].view(np.int64), np.full(len(starts), content), starts, stops, places))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)],
                                             ["key", "content", "start", "stop", "places"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(content, text, spans of key, start, stop) to (key, piece, content, start, bytes)."""
    for batch in batches:
        for content, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            raw = utf8(text.as_py()).tobytes()
            rows = [(s["key"], s["start"], raw[s["start"]:s["stop"] - 1 + WINDOW]) for s in spans.as_py()]
            keys, starts, parts = zip(*rows)
            names = [int.from_bytes(hashlib.blake2b(p, digest_size=8).digest(), signed=True) for p in parts]
            yield pa.RecordBatch.from_pydict({"key": keys, "piece": names, "content": [content] * len(rows),
                                              "start": starts, "bytes": parts})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, piece, bytes, copies), sorted by key, to the repeated starts (key, piece, first, stop) in each piece."""
    for rows in whole_groups(batches):
        key, piece, copies = (rows.column(c).to_numpy() for c in (0, 1, 3))
        parts = rows.column(2).to_pylist()
        sizes = np.array([len(part) for part in parts])
        groups = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        taken = 0
        while taken < len(groups) - 1:
            upto = taken + 1
            while upto < len(groups) - 1 and sizes[groups[taken]:groups[upto + 1]].sum() <= MERGE_BYTES:
                upto += 1
            a, b = groups[taken], groups[upto]
            taken = upto
            found = repeated_starts(parts[a:b]) if b - a > 1 or sizes[a] > WINDOW else np.zeros(sizes[a] + 1, bool)
            ends = np.cumsum(sizes[a:b] + 1)
            for k in np.flatnonzero(copies[a:b] > 1):  # a piece found twice is repeated throughout
                found[ends[k] - sizes[a + k] - 1:ends[k] - WINDOW] = True
            first, stop = runs(found)
            at = np.searchsorted(ends, first, side="right")
            offset = ends[at] - sizes[a + at] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[a + at]), pa.array(piece[a + at]), pa.array(first - offset), pa.array(stop - offset)],
                ["key", "piece", "first", "stop"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, piece, bytes, copies) to the hash and place of every window."""
    for batch in batches:
        for key, piece, part, copies in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = string_hashes(np.frombuffer(part, dtype=np.uint8), WINDOW).view(np.int64)
            n = len(hashes)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                np.full(n, key), np.full(n, piece), hashes, np.arange(n), np.full(n, copies))],
                ["key", "piece", "window", "first", "copies"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(content, text, copied, spans of start, stop) to what is left of each text."""
    for batch in batches:
        rows = []
        for content, text, copied, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data = utf8(text)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            for span in spans or ():
                change[span["start"]] += 1
                change[span["stop"] - 1 + WINDOW] -= 1
            gone = np.cumsum(change[:-1]) > 0 if not copied else np.full(len(data), len(data) >= WINDOW)
            rows.append((content, int(gone.sum()), len(runs(gone)[0]), data[~gone].tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             ["content", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``content, n_removed, n_spans, kept`` for each different text of ``docs`` (text) that loses bytes.

    A byte goes if it lies in a string of ``WINDOW`` bytes that also starts anywhere else, in the same row or another.
    ``kept`` (binary) are the remaining bytes, which need not be valid UTF-8, and ``content`` is the text's 64-bit
    hash.  Texts shorter than a window, empty and NULL ones lose nothing.
    """
    present = docs.filter(F.octet_length("text") >= WINDOW).select(F.xxhash64("text").alias("content"), "text")
    copied = present.groupBy("content").agg((F.count("*") > 1).alias("copied"))
    keyed = stage(present.mapInArrow(_keys, "key long, content long, start long, stop long, places long").distinct(),
                  "window-keys")
    shared = keyed.groupBy("key").agg(F.sum("places").alias("n")).filter("n > 1").select("key")
    spans = (keyed.join(shared, "key").groupBy("content")
             .agg(F.collect_list(F.struct("key", "start", "stop")).alias("spans")))
    concerned = stage(copied.join(spans, "content", "left").filter("copied or spans is not null"), "concerned-texts")
    texts = stage(one_text_each(present, concerned).join(concerned, "content"), "texts-with-repeats")

    cut = stage(texts.filter("spans is not null").select("content", "text", "spans")
                .mapInArrow(_pieces, "key long, piece long, content long, start long, bytes binary"), "pieces")
    distinct = stage(cut.groupBy("key", "piece").agg(F.first("bytes").alias("bytes"), F.count("*").alias("copies")),
                     "distinct-pieces").select("key", "piece", "bytes", "copies")
    crowded = distinct.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > MAX_PIECES).select("key")
    crowded = stage(crowded, "crowded-keys")
    merged = (distinct.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key")
              .mapInArrow(_merge, "key long, piece long, first long, stop long"))
    single = stage(distinct.join(crowded, "key", "left_semi")
                   .mapInArrow(_windows, "key long, piece long, window long, first long, copies long"), "windows")
    twice = single.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1").select("window")
    counted = single.join(twice, "window").selectExpr("key", "piece", "first", "first + 1 stop")
    found = stage(merged.union(counted), "repeated-windows")
    gone = (cut.select("key", "piece", "content", "start").join(found, ["key", "piece"])
            .groupBy("content").agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"),
                                                            (F.col("start") + F.col("stop")).alias("stop"))).alias("gone")))
    return (texts.select("content", "text", "copied").join(gone, "content", "left").filter("copied or gone is not null")
            .mapInArrow(_remove, "content long, n_removed long, n_spans long, kept binary"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, text`` for every row of ``docs`` (doc_id, text).

    ``text`` is what is left of the text.  Where the removal cuts through a character, U+FFFD stands for its remains;
    the checksum is over the exact bytes.
    """
    changed = stage(remove_repeats(docs), "texts-without-repeats")
    before = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", before.alias("text"), F.octet_length(before).cast("long").alias("n_bytes"),
                       F.sha2(before, 256).alias("sha256"), F.xxhash64("text").alias("content"))
    # only texts that may have changed travel to the join
    unchanged, others = sift(rows, changed)
    after = changed.select("content", "n_removed", "n_spans", F.make_valid_utf8(F.col("kept").cast("string")).alias("rest"),
                           F.sha2("kept", 256).alias("new_sha256"))
    return (others.join(after, "content", "left").unionByName(unchanged, allowMissingColumns=True)
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
                    F.coalesce("new_sha256", "sha256").alias("kept_sha256"), F.coalesce("rest", "text").alias("text")))
