"""Quality rules on compression bands: text that zstandard squeezes too well or hardly at all goes.

A text that repeats itself compresses far better than prose, random strings
hardly compress.  The ratio (raw bytes over compressed bytes) of good prose
also grows with its length, because a longer text offers more to refer back
to, and the ratio of random strings grows too, because the format's own
overhead weighs less.  So the limits depend on the length.  Two checks apply:

* the whole document must lie inside the band of its length class;
* fixed chunks of the document are judged one by one, so that a long stretch
  of junk inside a good document is found too; the document fails when more
  than a set share of its chunks lies outside the chunk band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from featurelake.llm.words import shingle_hashes, utf8, word_hashes, word_spans

#: (length in bytes, least ratio), with straight lines over the logarithm of the length between them.  Random base64
#: lies below at every length (1.08 at 200 bytes, 1.29 at 1,000, 1.36 at most), ordinary prose above (1.12, 1.57, over 2).
FLOORS = ((200, 1.1), (300, 1.15), (400, 1.21), (600, 1.3), (1_000, 1.38), (2_000, 1.43), (4_096, 1.46), (16_000, 1.5))
#: (shortest length in bytes, greatest ratio) by length class.  Texts below the first class are too short for a
#: meaningful ratio and pass.
CEILINGS = ((200, 2.6), (1_000, 3.0), (4_000, 3.5), (16_000, 4.5))
CHUNK_BYTES = 4_096
CHUNK_CEILINGS = ((CHUNK_BYTES, 3.5),)
BAD_CHUNK_SHARE = 0.3
MIN_WORDS = 10
MAX_REPEATED_SHARE = 20

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_ASCII_SPACE = " \t\n\v\f\r"

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, n_chunks long, n_bad_chunks long")


def least_ratio(n_bytes: int) -> float:
    """The ratio that a text of this length must reach."""
    lengths, ratios = zip(*FLOORS)
    return float(np.interp(np.log(n_bytes), np.log(lengths), ratios))


def in_band(n_bytes: int, ratio: float, ceilings=CEILINGS) -> bool:
    """Whether a text of this length and ratio lies inside the band for its length."""
    greatest = [most for shortest, most in ceilings if n_bytes >= shortest]
    return not greatest or least_ratio(n_bytes) <= ratio <= greatest[-1]


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    if len(words) <= size:
        return 0
    windows = shingle_hashes(words, size)
    _, group, count = np.unique(windows, return_inverse=True, return_counts=True)
    if len(count) == len(windows):
        return 0
    found = np.flatnonzero(count[group] > 1)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + size, -1)
    return int((np.cumsum(change) > 0).sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_ASCII_SPACE)]
    return len(lines) - len(set(lines))


def judge(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """All columns of ``SCHEMA`` but the id, for one whole text."""
    data = utf8(text)
    starts, ends = word_spans(data)
    n_words = len(starts)
    n_repeat = repeated_words(word_hashes(data, starts, ends))
    # continuation bytes (10xxxxxx) don't start a character
    chars = int(((data & 0xC0) != 0x80).sum()) - (len(data) - int((ends - starts).sum()))
    failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_SHARE * n_words
    raw = data.tobytes()
    ratio = len(raw) / len(compressor.compress(raw)) if raw else 1.0
    # the last chunk takes the rest, so no chunk is shorter than CHUNK_BYTES
    cuts = [k * CHUNK_BYTES for k in range(len(raw) // CHUNK_BYTES)] + [len(raw)]
    chunks = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
    bad = sum(not in_band(len(c), len(c) / len(compressor.compress(c)), CHUNK_CEILINGS) for c in chunks)
    kept = not failed and in_band(len(raw), ratio) and bad <= BAD_CHUNK_SHARE * len(chunks)
    return (n_words, chars, int(_SYMBOLS[data].sum()), duplicate_lines(text or ""), n_repeat, failed, kept, ratio,
            len(chunks), bad)


def compression_quality(docs: DataFrame) -> DataFrame:
    """Word counts, base rules and the compression verdict for every row of ``docs`` (doc_id, text).

    ``kept`` is false when the base rules fail (fewer than ten words, or more than a fifth of the words repeated)
    or when the text leaves its compression bands.  NULL and empty texts have no words and fail.  Repeated rows
    give repeated results; an empty table gives an empty one; other columns are ignored.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            columns = list(zip(*(judge(text.as_py(), compressor) for text in batch.column(1))))
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(step, SCHEMA)
