"""Vector codes, nearest neighbours and the conversation trie against plain computations over invented rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featurelake.llm import neighbours, prefix_trie, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, rank int, score string"


def vector_rows(seed: int, count: int, length: int) -> list[tuple]:
    """Invented vectors of different lengths with repeats, and rows that can't be used; other columns have clashing names."""
    draw = np.random.default_rng(seed)
    made = (draw.normal(size=(count, length)) * draw.uniform(0.5, 1.5, (count, 1))).astype(np.float32).tolist()
    made += [made[3]] * 40 + [[0.25] * length] * 3
    odd = [None, [], [1.0] * (length + 1), [None] + [1.0] * (length - 1), [float("nan")] * length,
           [float("inf")] + [0.0] * (length - 1)]
    return [(k, v, None if k % 7 == 0 else k % 3, -1, "x") for k, v in enumerate(made + odd)], len(made)


def plain_codes(rows):
    rows = sorted(rows, key=lambda r: r[0])
    whole = np.floor(256 * np.array([r[1] for r in rows], dtype=np.float64)).astype(np.int64)
    parts = np.pad(whole, ((0, 0), (0, -whole.shape[1] % 16))).reshape(len(rows), 16, -1)
    books = parts[:64].swapaxes(0, 1).copy()
    for last in (False, False, True):
        far = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        near = far.argmin(axis=2)
        if not last:
            for p, k in {(p, k) for row in near for p, k in enumerate(row)}:
                mine = parts[near[:, p] == k, p]
                books[p, k] = mine.sum(axis=0) // len(mine)
    checksum = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {r[0]: (bytes(n.tolist()).hex(), int(f.min(axis=1).sum())) for r, n, f in zip(rows, near, far)}, checksum


@pytest.mark.parametrize("count, length", [(700, 32), (30, 10)])
def test_codes_equal_plain_k_means(spark, count, length):
    rows, usable = vector_rows(1, count, length)
    codes, checksum = plain_codes(rows[:usable])
    found = vector_codes.code_report(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == codes and len(found) == usable
    assert {r.codebooks_sha256 for r in found} == {checksum}
    per_label = defaultdict(int)
    for r in found:
        per_label[rows[r.vec_id][2]] += r.error
    assert all(r.label_error == per_label[rows[r.vec_id][2]] for r in found)


def test_bounds_hold_over_many_rounds():
    draw = np.random.default_rng(2)
    parts = vector_codes.to_integers(draw.normal(size=(400, 32))).reshape(400, 16, -1)
    books = parts[:64].swapaxes(0, 1).copy()
    state = vector_codes.Closest.measured(parts, books, vector_codes.MOST_STORED)
    for _ in range(6):
        moved = books + draw.integers(-20, 21, books.shape)
        place = state.follow(parts, moved, np.sqrt(((moved - books) ** 2).sum(axis=2)))
        state.shrink(max(vector_codes.LEAST_STORED, place + 1))
        books = moved
        assert (state.near[:, :, 0] == ((parts[:, :, None] - books[None]) ** 2).sum(axis=3).argmin(axis=2)).all()


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rows, usable = vector_rows(3, 2_500, 24)
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, k=10).collect():
        found[r.query_id].append(r)
    vectors = np.array([r[1] for r in rows[:usable]], dtype=np.float64)
    hits = total = 0
    for query in range(0, usable, 20):
        scores = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(usable), -scores.round(9))) if k != query][:10]
        mine = sorted(found.pop(query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11)) and query not in {r.vec_id for r in mine}
        assert [(r.score, r.vec_id) for r in mine] == sorted(((r.score, r.vec_id) for r in mine), key=lambda s: (-s[0], s[1]))
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]], atol=1e-12)
        hits, total = hits + len(set(best) & {r.vec_id for r in mine}), total + 10
    assert not found and hits / total >= 0.9


def test_copies_of_a_query_are_its_neighbours_by_id(spark):
    rows = [(k, [1.0, 2.0] if k % 2 else [float(k), -1.0], 0, 0, "") for k in range(4_000)] + [(1, [1.0, 2.0], 0, 0, "")]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS).filter("vec_id % 2 = 1 or vec_id < 3"),
                                          F.col("vec_id") == 5, k=4)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 3, 7, 9]


def test_vector_operators_accept_empty_tables(spark):
    for rows in ([], [(1, None, 1, 1, "")], [(20, [1.0, 0.5], None, 1, "")]):
        table = spark.createDataFrame(rows, VECTORS)
        usable = int(bool(rows) and rows[0][1] is not None)
        assert vector_codes.code_report(table).count() == usable
        assert neighbours.nearest_neighbours(table, F.lit(True)).count() == 0


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for begin, ids in members.items():
        below = [b for b in members if b[:len(begin)] == begin]
        inner = {b[:-1] for b in below if b}
        ends = sorted(i for i in ids if len(conversations[i]) == len(begin))
        rows.append((min(ids), len(begin), min(members[begin[:-1]]) if begin else None, len(ids),
                     sum(b[:-1] == begin for b in members if b), sum(b not in inner for b in below),
                     sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_trie_equals_a_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", 60)  # several tries per task
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 3)
    draw = np.random.default_rng(4)
    # invented turns of few kinds, so that conversations share beginnings of any length
    conversations = {k: [("user", "é" * int(x)) for x in draw.integers(0, 3, int(draw.integers(0, 12)))] for k in range(150)}
    conversations |= {k: [("user", "hello"), ("assistant", "")] * 3 for k in range(200, 230)}
    rows = [(k, None if at == 0 else at, role, text or None, "x", 1)
            for k, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1)],
                                  "conv_id long, turn long, role string, text string, prefix string, size int").repartition(7)
    named = spark.createDataFrame([(k,) for k in conversations] * 2, "conv_id long")
    found = prefix_trie.conversation_trie(turns, named)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(conversations)
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0


def test_conversations_stay_whole_beside_large_texts(spark):
    # invented turns, large enough for Spark to read them in more parts than the few conversation ids
    text = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(12)), lambda x: F.sha2(F.concat("id", x), 512)))
    turns = spark.range(12_000).select(F.expr("id div 3").alias("conv_id"), (F.col("id") % 3).alias("at"),
                                       F.lit("user").alias("role"), text.alias("text"))
    numbered = turns.withColumn("turn", F.row_number().over(Window.partitionBy("conv_id").orderBy("at"))).drop("at")
    found = prefix_trie.conversation_trie(numbered, turns.select("conv_id"))
    assert {(r.depth, r.n): r.members for r in found.groupBy("depth").agg(
        F.count("*").alias("n"), F.sum("n_convs").alias("members")).collect()} == {
            (0, 1): 4_000, (1, 4_000): 4_000, (2, 4_000): 4_000, (3, 4_000): 4_000}
