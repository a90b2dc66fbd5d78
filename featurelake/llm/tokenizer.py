"""A byte-level BPE tokenizer built from a rank file."""

from __future__ import annotations

import base64
import os
import re

import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: The white space of SPLIT_PATTERN in runs so long that its look-ahead could exhaust the stack.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
#: Free in the rank file, so no text yields it.
END_OF_DOCUMENT = 50_256


class Tokenizer:
    """Encodes whole texts.  To use one in tasks, broadcast its ``ranks`` and make a new one from them in each task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self._encodings = ranks, {}

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Read a rank file; without a path, ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
            return cls({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})

    def _encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks,
                                                         special_tokens={})
        return self._encodings[pattern]

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text; none for NULL."""
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text or ""):
            # as SPLIT_PATTERN does, keep the run together but leave its last character to a word that follows
            end = run.end() - (run.end() < len(text))
            ids += self._encoding().encode_ordinary(text[done:run.start()])
            ids += self._encoding(r"\s+").encode_ordinary(text[run.start():end])
            done = end
        return ids + self._encoding().encode_ordinary(text[done:]) if text else []

    def decode(self, ids: list[int]) -> str:
        return self._encoding().decode(ids)
