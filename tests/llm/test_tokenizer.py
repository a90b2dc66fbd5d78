"""Texts with very long runs of one character."""

from __future__ import annotations

import pytest

from featurelake.llm import packing, tokenizer
from featurelake.llm.tokenizer import Tokenizer


@pytest.fixture(scope="module")
def encoder() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.mark.parametrize("run", [" " * 5_000_000, "\n" * 5_000_000, "\u3000" * 2_000_000, "e" * 5_000_000])
def test_long_runs_are_encoded_in_full(encoder, run):
    text = f"before{run}behind"
    assert encoder.decode(encoder.encode(text)) == text


def test_long_white_space_gets_the_same_ids_however_it_is_found(encoder, monkeypatch):
    texts = [f"{a}{run}{b}" for a in ("", "x", "x.") for b in ("", "word", "7", "!", "\x1c", "'s")
             for run in (" " * 12, "\n" * 9 + " ", " \t\r\n" * 5, "\x85\u2003 " * 4)]
    plain = [encoder.encode(text) for text in texts + ["".join(texts)]]
    monkeypatch.setattr(tokenizer, "LONG_SPACE", tokenizer.re.compile(tokenizer.LONG_SPACE.pattern.replace("10000", "5")))
    assert [encoder.encode(text) for text in texts + ["".join(texts)]] == plain


def test_packing_a_text_of_white_space(spark, encoder):
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, None)], "doc_id long, text string")
    assert packing.pack_documents(docs, encoder).selectExpr("sum(n_tokens) n").first().n == 2 + len(encoder.encode(" " * 1_000_000))
