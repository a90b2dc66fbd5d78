"""Each operator against a plain computation over small, invented rows, odd ones included."""

from __future__ import annotations

import base64
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from featurelake.llm import (compression, decontaminate, jaccard, mixing, packing, quality, separators, shards,
                             surrogates)
from featurelake.llm.texts import _first_copies, one_text_each
from featurelake.llm.tokenizer import END_OF_DOCUMENT, Tokenizer

DOCS = "doc_id long, text string, source string, size long, content string"


def prose(seed: int, n_words: int) -> str:
    """Invented words with the letter frequencies of nothing in particular."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrstdm") for _ in range(draw.randint(2, 9))) for _ in range(n_words))


def frame(spark, texts, source="a"):
    """Rows whose extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(k, t, source, -1, "x") for k, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "word", "one two three", "é" * 300, "\n".join(["same line here"] * 3), "a" * 70_000]


# --- texts ---

def test_one_text_each_moves_one_copy_per_split(spark):
    rows = spark.range(0, 4_000, 1, 4).selectExpr("id % 3 content", "concat('text ', id % 3) text")
    wanted = spark.createDataFrame([(0,), (2,), (2,), (9,)], "content long")
    assert sorted(map(tuple, one_text_each(rows, wanted).collect())) == [(0, "text 0"), (2, "text 2")]
    batches = [pa.RecordBatch.from_pydict({"content": [1, 1, 2], "text": ["a", "a", "b"]}),
               pa.RecordBatch.from_pydict({"content": [2, 1], "text": ["b", "a"]})]
    assert [b.to_pydict() for b in _first_copies(iter(batches))] == [{"content": [1, 2], "text": ["a", "b"]}]


# --- compression bands ---

def plain_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = defaultdict(list)
    for k in range(len(words) - 4):
        windows[tuple(words[k:k + 5])].append(k)
    repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_compression_rules_match_a_plain_count_and_judge_repetition(spark):
    good = [prose(k, n) for k, n in enumerate((12, 60, 700, 9_000))]
    # every word differs, so the base rules pass, but the text is one pattern throughout
    monotonous = " ".join(f"item{k:06d}" for k in range(3_000))
    noise = " ".join("".join(chr(0x4E00 + random.Random(k * 99 + j).randrange(20_000)) for j in range(9)) for k in range(400))
    texts = ODD + good + [monotonous, noise, good[1] + " #a *b\n" + good[1], "x y z v w x y z v w q"]
    rows = {r.doc_id: r for r in compression.compression_quality(frame(spark, texts)).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_rules(text)
        assert not (r.kept and r.base_failed)
    assert all(rows[len(ODD) + k].kept for k in range(4))
    assert not rows[texts.index(monotonous)].base_failed and not rows[texts.index(monotonous)].kept
    assert compression.compression_quality(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("word_chars", [8, 19, 76])
def test_random_strings_fail_at_every_length(word_chars):
    compressor = zstandard.ZstdCompressor(level=3)
    draw = random.Random(word_chars)

    def noise(n_bytes):
        raw = base64.b64encode(draw.randbytes(n_bytes)).decode()
        return "\n".join(raw[k:k + word_chars] for k in range(0, len(raw), word_chars))[:n_bytes]

    for n_bytes in (200, 250, 350, 500, 700, 999, 1_000, 1_500, 2_500, 3_999, 4_000, 9_000, 15_999, 16_000, 90_000):
        text = noise(n_bytes)
        assert not compression.in_band(n_bytes, n_bytes / len(compressor.compress(text.encode()))), n_bytes
    # a long stretch inside a good document
    verdict = dict(zip([f.split()[0] for f in compression.SCHEMA.split(", ")][1:],
                       compression.judge(prose(1, 3_000) + "\n" + noise(20_000), compressor)))
    assert not verdict["base_failed"] and not verdict["kept"] and verdict["n_bad_chunks"] >= 4


# --- near-duplicates ---

def plain_links(texts, threshold=0.8):
    sets = {}
    for text in {t for t in texts if t is not None}:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[text] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    first = {t: texts.index(t) for t in sets}
    root, links = {t: t for t in sets}, Counter()

    def find(t):
        while root[t] != t:
            t = root[t]
        return t

    for a in sets:
        for b in sets:
            if first[a] < first[b] and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links.update([a, b])
                low, high = sorted([find(a), find(b)], key=first.get)
                root[high] = low
    return [(k, 0) if t is None else (first[find(t)], links[t]) for k, t in enumerate(texts)]


def near_copies(seed, count, n_words=120):
    words = prose(seed, n_words).split()
    draw = random.Random(seed)
    for k in range(count):
        changed = list(words)
        for _ in range(k % 4):
            changed[draw.randrange(n_words)] = f"changed{k}"
        yield " ".join(changed)


@pytest.mark.parametrize("block_nodes", [2_048, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", block_nodes)
    texts = (ODD + [prose(k, 50) for k in range(20)] + [t for s in (5, 6) for t in near_copies(s, 25)]
             + ["one two three", "", "word  word"] + [prose(3, 50)] * 4)
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.link_documents(frame(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == plain_links(texts)


def test_one_document_of_each_class_stays(spark):
    texts = [None, None, "", ""] + list(near_copies(5, 12)) + [prose(1, 40)]
    docs = frame(spark, texts)
    kept = jaccard.drop_near_duplicates(docs.union(docs))
    classes = {c for t, (c, _) in zip(texts, plain_links(texts)) if t is not None}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([0, 0, 1, 1, *classes])
    assert jaccard.drop_near_duplicates(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    least = jaccard.least_agreement(0.8, 1e-6)
    assert len(least) == jaccard.N_VALUES // jaccard.STEP
    agreement = np.random.default_rng(1).random((20_000, jaccard.N_VALUES)) < 0.8
    steps = agreement.cumsum(axis=1)[:, jaccard.STEP - 1::jaccard.STEP]
    assert (steps < np.array(least)).any(axis=1).sum() <= 2
    unlike = np.random.default_rng(2).random((2_000, jaccard.N_VALUES)) < 0.3
    assert (unlike.cumsum(axis=1)[:, jaccard.STEP - 1::jaccard.STEP] < np.array(least)).any(axis=1).mean() > 0.99


# --- quality classifier ---

def test_quality_scores_unseen_texts(spark):
    texts = [prose(k, 80) for k in range(150)] + [" | ".join(prose(k, 80).upper().split()) for k in range(150, 300)]
    docs = frame(spark, texts + ODD)
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300) if k % 3] + [(None, 1), (1, None), (2, 1)],
                                   "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    rows = {r.doc_id: r.score for r in scored.collect()}
    assert len(rows) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in rows.values())
    unseen = [(rows[k] >= 0.5) == (k < 150) for k in range(0, 300, 3)]
    assert np.mean(unseen) > 0.95
    alone = quality.train_quality_model(docs, labels.filter("quality = 1"))
    assert quality.score_quality(docs, alone).select("score").distinct().count() == 1
    empty = quality.train_quality_model(docs, labels.limit(0))
    assert quality.score_quality(docs, empty).first().score == pytest.approx(0.5)


# --- tokens: packing and separators ---

def test_packed_rows_hold_every_token_once(spark):
    tokenizer = Tokenizer.from_file()
    texts = ODD + [prose(k, 5 + 37 * k) for k in range(30)]
    rows = packing.pack_documents(frame(spark, texts), tokenizer, row_tokens=64, block_tokens=5_000).collect()
    pieces = defaultdict(dict)
    for r in rows:
        ids, places = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(places) == 64 and r.cu_seqlens[-1] == r.n_tokens
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert (places[a:b] == np.arange(b - a)).all()
            pieces[doc][offset] = ids[a:b].tolist()
    for k, text in enumerate(texts):
        joined = [i for _, ids in sorted(pieces[k].items()) for i in ids]
        assert joined.pop() == END_OF_DOCUMENT and tokenizer.decode(joined) == (text or "")


def test_best_fit_takes_the_least_sufficient_room():
    draw = random.Random(4)
    lengths = [draw.randint(1, 50) for _ in range(400)]
    room, expected = [], []
    for piece in sorted(range(400), key=lambda i: (-lengths[i], i)):
        fits = [r for r in room if r >= lengths[piece]]
        room.append(50) if not fits else None
        least = min(fits, default=50)
        room.remove(least)
        room.append(least - lengths[piece])
        expected.append(least)
    rows = packing.best_fit_decreasing(lengths, 50)
    assert sorted(i for row in rows for i in row) == list(range(400))
    assert sorted(50 - sum(lengths[i] for i in row) for row in rows) == sorted(room)


def test_separator_scan_stitches_documents_across_blocks(spark, tmp_path):
    draw = random.Random(3)
    expected = {}
    for name in ("a", "b", "c", "d"):
        lengths = [draw.choice([0, 0, 1, 3, 40]) for _ in range(30)] if name != "d" else []
        ids = [i for n in lengths for i in [7] * n + [9]]
        if name == "b":
            ids, lengths = ids + [7] * 25, lengths + [25]
        np.array(ids, dtype="<u2").tofile(tmp_path / f"{name}.bin")
        expected |= {(name, k): n for k, n in enumerate(lengths)}
    for block_bytes in (2, 14, 1 << 20):
        found = separators.document_lengths(spark, str(tmp_path), separator=9, block_bytes=block_bytes).collect()
        assert {(r.file[-5], r.document): r.n_tokens for r in found} == expected and len(found) == len(expected)


# --- benchmark leaks ---

def test_benchmark_items_are_found_where_they_stand(spark):
    items = [prose(900 + k, 15 + 5 * k) for k in range(6)]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short")], "item_id long, text string")
    edited = items[5].split()
    edited[0] = "edited"  # one shingle of 36 differs on either side
    texts = ODD + [prose(k, 90) for k in range(10)]
    clean = len(texts)
    texts += [items[0], f"{prose(31, 40)} {items[1].upper()}\n{prose(32, 9)}", items[2] + " and " + items[3],
              prose(33, 20) + " " + " ".join(edited), " ".join(items[4].split()[:9])]
    docs = frame(spark, texts)
    rows = decontaminate.find_benchmark_items(docs.union(docs), benchmark).collect()
    assert {(r.doc_id - clean, r.item_id) for r in rows} == {(0, 0), (1, 1), (2, 2), (2, 3), (3, 5)}
    assert {(r.first_word, r.n_words) for r in rows if r.item_id in (1, 3)} == {(40, 20), (26, 30)}
    assert len(rows) == 5
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(clean), clean + 4]


def test_items_with_changed_end_words_are_found(spark):
    items = [prose(2_000 + k, 30) for k in range(80)]
    # two of 26 shingles differ on either side, so the similarity is about 0.86
    texts = [" ".join(["first", *item.split()[1:-1], "last"]) for item in items]
    rows = decontaminate.find_benchmark_items(frame(spark, texts), frame(spark, items).withColumnRenamed("doc_id", "item_id"))
    similar = {(r.doc_id, r.item_id): r.similarity for r in rows.collect()}
    assert set(similar) == {(k, k) for k in range(80)} and min(similar.values()) >= 0.8


def test_every_fingerprint_within_the_radius_shares_a_block_value():
    draw = random.Random(8)
    near = set(decontaminate.FLIPS)
    for _ in range(2_000):
        change = sum(1 << bit for bit in draw.sample(range(64), decontaminate.RADIUS))
        assert any((change >> (16 * k)) & 0xFFFF in near for k in range(4))


# --- surrogates ---

def test_surrogates_are_consistent_distinct_and_alike(spark):
    # invented addresses, numbers and names
    texts = ["Write to Jane.Roe7@mail3.example.com or +1 (212) 555-0143.", "JANE.ROE7@MAIL3.EXAMPLE.COM, 1-212",
             "Card 4111 1111 1111 1111, again 4111111111111111", "Mrs. Anna Petrova met Mr Bell. госпожа Иванова",
             "host 10.20.30.40 up", "version 1.2.3 of 2024, 12345 items", *[f"at 7.7.7.{k} now" for k in range(200)]]
    rows = {r.doc_id: r for r in surrogates.replace_entities(frame(spark, texts + ODD), "test key").collect()}
    new = [rows[k].text for k in range(len(texts))]
    assert [rows[k].n_entities for k in range(6)] == [2, 1, 2, 3, 1, 0] and new[5] == texts[5]
    assert re.fullmatch(r"Write to \S+@example\.com or \+1 \(\d{3}\) \d{3}-\d{4}\.", new[0])
    assert new[0].split()[2].upper() == new[1].split(",")[0]
    grouped, plain = re.fullmatch(r"Card ((?:\d{4} ?){4}), again (\d{16})", new[2]).groups()
    assert grouped.replace(" ", "") == plain != "4111111111111111"
    assert new[3].split()[1] in surrogates.FIRST_NAMES["latin", "f"] and re.search(r"госпожа [А-Я][а-я]+$", new[3])
    assert len(set(new[6:])) == 200 and not set(new[6:]) & set(texts)
    assert all((rows[len(texts) + k].text, rows[len(texts) + k].n_entities) == (t, 0) for k, t in enumerate(ODD))


def test_clashing_surrogates_are_drawn_again(spark, monkeypatch):
    first = surrogates.draw
    monkeypatch.setattr(surrogates, "draw", lambda key, kind, entity, attempt:
                        f"{1 + zlib.crc32(entity.encode()) % 9 if not attempt else 100 + attempt}.1.1.1"
                        if attempt < 3 else first(key, kind, entity, attempt))
    texts = [f"at 7.7.7.{k} now" for k in range(60)] + ["at 3.1.1.1 now"]
    made = [r.text for r in surrogates.replace_entities(frame(spark, texts), "k").collect()]
    assert len(set(made)) == 61 and not set(made) & set(texts)


# --- mix and shards ---

def test_mix_reaches_target_weights_and_repeats_whole_rows(spark):
    texts = [prose(k, 20) for k in range(3_000)]
    docs = frame(spark, texts[:2_700], "big").union(frame(spark, texts[2_700:], "small")).union(frame(spark, ODD, None))
    targets = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, targets.filter("source != 'absent'"))
    assert mixed.columns == [*docs.columns, "copy"]
    sizes = {r.source: r.chars for r in mixed.groupBy("source").agg({"text": "count"}).toDF("source", "chars").collect()}
    assert set(sizes) == {"big", "small"} and 0.85 < sizes["big"] * 1.0 / sizes["small"] < 1.15
    again = mixing.mix_sources(docs.repartition(3), targets.filter("source != 'absent'"))
    assert sorted(mixed.select("source", "doc_id", "copy").collect()) == sorted(again.select("source", "doc_id", "copy").collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0 and mixing.mix_sources(docs).count() > 0


def test_poisson_counts_have_the_right_mean_and_spread(spark):
    for mean in (0.3, 4.0, 30.0):
        steps = spark.range(1).select(mixing.poisson_steps(mixing.F.lit(mean)).alias("s")).first().s
        chance = np.diff([0.0, *steps])
        k = np.arange(len(chance))
        assert chance.sum() == pytest.approx(1) and (k * chance).sum() == pytest.approx(mean)
        assert ((k - mean) ** 2 * chance).sum() == pytest.approx(mean)


def test_shards_keep_equal_texts_together_and_balance_bytes(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_SLICE", 50)
    texts = ODD + [prose(k % 150, 5 + k % 150) for k in range(400)]
    rows = shards.balanced_shards(frame(spark, texts), 3).collect()
    assert len(rows) == len(texts)
    places, slots = {}, defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert places.setdefault(raw, r.shard) == r.shard
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == {0, 1, 2}
    # the loads are those of placing every group one by one
    groups = Counter()
    for text in texts:
        groups[(text or "").encode()] += len((text or "").encode()) + 1
    loads = Counter()
    for r in rows:
        loads[r.shard] += r.size
    assert sorted(loads.values()) == sorted(one_by_one(groups.values(), 3))
    assert shards.balanced_shards(frame(spark, texts).limit(0)).count() == 0


def one_by_one(sizes, n_shards: int) -> list[int]:
    """The loads after each item, largest first, went to the least-loaded shard."""
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@pytest.mark.parametrize("seed", range(40))
def test_equal_sizes_are_dealt_as_one_by_one(seed):
    draw = random.Random(seed)
    sizes = {draw.randint(1, 10 ** draw.randint(1, 5)): draw.randint(1, 10 ** draw.randint(0, 3)) for _ in range(draw.randint(1, 30))}
    dealt = shards.longest_first(list(sizes.items()), 8)
    ordered = sorted(sizes.items(), reverse=True)
    assert [sum(given) for given in dealt] == [count for _, count in ordered]
    loads = [sum(size * given[shard] for (size, _), given in zip(ordered, dealt)) for shard in range(8)]
    assert loads == one_by_one([size for size, count in ordered for _ in range(count)], 8)


def test_longest_first_is_near_even():
    sizes = Counter(random.Random(k).randint(1, 1_000) for k in range(500))
    dealt = shards.longest_first(list(sizes.items()), 8)
    load = [sum(size * given[shard] for size, given in zip(sorted(sizes, reverse=True), dealt)) for shard in range(8)]
    assert max(load) - min(load) <= 5


def test_many_small_groups_beside_a_large_one():
    (_, large), (_, small) = zip(((10 ** 13, 1), (7, 10 ** 12)), shards.longest_first([(7, 10 ** 12), (10 ** 13, 1)], 8))
    assert sum(large) == 1 and small[large.index(1)] == 0 and max(small) - min(s for s in small if s) <= 1
