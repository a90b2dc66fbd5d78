"""Words, shingles and 64-bit fingerprints of whole texts, vectorised over UTF-8 bytes.

A word is a run of bytes other than the ASCII white space characters (space
and 0x09 to 0x0D).  Fingerprints are deterministic across processes and
machines; two different words or shingles share one with a chance of 2^-64.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * _BASE)


def utf8(text: str | None) -> np.ndarray:
    """The bytes of a text; none for NULL.  Lone surrogates are kept as their three bytes."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of each word."""
    solid = np.zeros(len(data) + 2, dtype=np.int8)
    solid[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(solid))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One fingerprint per word."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    values = _BYTE_VALUES[data[~_SPACE[data]]] * powers[place]
    return mix64(np.add.reduceat(values, first))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One fingerprint per run of ``size`` words; a shorter text has one shingle of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + count]
    return mix64(total)


def text_shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a whole text, sorted."""
    data = utf8(text)
    return np.unique(shingle_hashes(word_hashes(data, *word_spans(data)), size))
