"""Repeated byte strings against a plain search, over invented texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from featurelake.llm import repeats


def letters(seed: int, n: int, pool: str = "abcdefgh \n") -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(pool) for _ in range(n))


def plain(texts: list[str | None], window: int = repeats.WINDOW) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for r in raw:
        for k in range(len(r) - window + 1):
            seen[r[k:k + window]] = seen.get(r[k:k + window], 0) + 1
    out = []
    for r in raw:
        gone = np.zeros(len(r), dtype=bool)
        for k in range(len(r) - window + 1):
            if seen[r[k:k + window]] > 1:
                gone[k:k + window] = True
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out.append((len(r), int(gone.sum()), len(repeats.runs(gone)[0]), hashlib.sha256(kept).hexdigest()))
    return out


def sample_texts() -> list[str | None]:
    passage, other = letters(1, 900), letters(2, 450, "éüß漢 ab")
    near = letters(3, 3_000)
    return [None, "", "short", letters(4, 399), letters(5, 2_000), letters(5, 400), passage, passage,
            letters(6, 300) + passage[100:700] + letters(7, 200), letters(8, 10) + passage[:401],
            passage[:399] + "#" + passage[400:], other + letters(9, 50) + other, "ab" * 1_500, "ab" * 300, "x" * 400, "x" * 401,
            near, near[:1_500] + "!" + near[1_500:], near[:700] + near[1_200:], near[2_000:] + near[:1_000]]


@pytest.mark.parametrize("max_pieces", [repeats.MAX_PIECES, 0])
def test_removed_bytes_match_a_plain_search(spark, monkeypatch, max_pieces):
    monkeypatch.setattr(repeats, "MAX_PIECES", max_pieces)
    monkeypatch.setattr(repeats, "MERGE_BYTES", 3_000)
    texts = sample_texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, key string, content long")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.repeat_report(docs).collect()}
    assert [rows[k] for k in range(len(texts))] == plain(texts)
    assert repeats.repeat_report(docs.limit(0)).count() == 0


def test_report_returns_what_is_left_of_each_text(spark):
    passage = letters(41, 600)
    texts = [None, "short", "before " + passage, passage + " behind", "é" + letters(42, 400), letters(43, 500) + "é",
             letters(43, 500) + "è"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in repeats.repeat_report(docs).collect()}
    # the last two share the first byte of their last letter as well
    assert [rows[k] for k in range(len(texts))] == ["", "short", "before ", " behind", texts[4], "\ufffd", "\ufffd"]


@pytest.mark.parametrize("max_pieces", [repeats.MAX_PIECES, 0])
def test_repeats_at_a_short_distance_inside_one_text(spark, monkeypatch, max_pieces):
    monkeypatch.setattr(repeats, "MAX_PIECES", max_pieces)
    # no two of these texts share a window
    texts = ["x" * 2_000, letters(21, 337) * 3, letters(22, 338) * 3, letters(23, 700) + letters(24, 259) * 3 + letters(25, 90),
             "yz" * 201, "w" * 401, "v" * 400, letters(26, 150) * 2 + letters(27, 600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.repeat_report(docs).collect()}
    assert [rows[k] for k in range(len(texts))] == plain(texts)


def test_merged_transforms_find_every_repeated_window():
    draw = random.Random(11)
    pool = [letters(k, 600).encode() for k in range(5)]
    pieces = []
    for _ in range(40):
        part = draw.choice(pool)
        a = draw.randrange(0, 200)
        pieces.append(letters(draw.randrange(10**9), draw.randrange(60)).encode() + part[a:a + draw.randrange(400, 600)])
    found = repeats.repeated_starts(pieces)
    windows: dict[bytes, list[int]] = {}
    at = 0
    for piece in pieces:
        for k in range(len(piece) - repeats.WINDOW + 1):
            windows.setdefault(piece[k:k + repeats.WINDOW], []).append(at + k)
        at += len(piece) + 1
    assert np.flatnonzero(found).tolist() == sorted(k for places in windows.values() if len(places) > 1 for k in places)
