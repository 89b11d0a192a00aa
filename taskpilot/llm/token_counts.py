"""Exact token counts and ids for whole texts, encoded in Arrow batches.

Texts are taken in blocks of equal bytes and split where no token can span:
before white space that a visible character follows, and between ASCII
letters and ASCII punctuation.  The tokenizer's special strings stay whole, with any white
space before them.  Each distinct piece is encoded once for each
worker by the tokenizer itself, so frequent words cost one lookup.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame

from .text_arrays import LETTER, WHITE, TextBlock, hash_spans, row_sums
from .text_columns import add_text_columns

# What a worker remembers at most; beyond either, it starts anew.
MAX_PIECES = 300_000
MAX_IDS = 3_000_000
ENCODED_BYTES = 1 << 20  # texts encoded at a time

# First bytes of the UTF-8 forms of white space beyond ASCII.
_MAYBE_WHITE = WHITE.copy()
_MAYBE_WHITE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_BAR, _QUOTE = ord("|"), ord("'")
# After these, a letter starts a new token: ASCII punctuation but the quote of
# contractions and the bar of special tokens.
_BREAK = np.zeros(256, bool)
_BREAK[33:127] = True
_BREAK[LETTER] = _BREAK[48:58] = False
_BREAK[[_BAR, _QUOTE]] = False
# Before these, a letter run ends.
_ENDS = np.zeros(256, bool)
_ENDS[:128] = True
_ENDS[LETTER] = False
_ENDS[_BAR] = False


def piece_starts(block: TextBlock, special: re.Pattern | None = None) -> np.ndarray:
    """Where pieces start that encode as they do inside their text; ``special`` matches the tokenizer's special strings."""
    b = block.data
    cut = np.zeros(len(b), bool)
    if len(b) > 1:
        cut[:-1] = WHITE[b[:-1]] & ~_MAYBE_WHITE[b[1:]]
        cut[1:] |= (LETTER[b[:-1]] & _ENDS[b[1:]]) | (_BREAK[b[:-1]] & LETTER[b[1:]])
    edges = block.offsets[:-1][block.offsets[:-1] < len(b)]
    # the last byte of a text has no follower there
    last = edges[edges > 0] - 1
    cut[last] &= ~WHITE[b[last]]
    # White space before a special string is encoded as at the end of a text: all at once.
    found = [m.span() for m in special.finditer(b)] if special else []
    for start, end in found:
        if np.searchsorted(edges, start, "right") == np.searchsorted(edges, end - 1, "right"):
            cut[max(start - 1, 0) : end] = False
            cut[start] = True
    cut[edges] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Ids of text pieces, kept by piece hash."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        strings = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))) if strings else None
        self.clear()

    def clear(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = [np.zeros(1, np.int64)], [np.zeros(0, np.uint32)]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For the block's pieces: each piece's place in ``first``; ``first`` and ``ids``; each text's first piece."""
        if len(self.keys) > MAX_PIECES or len(self.ids[0]) > MAX_IDS:
            self.clear()
        starts = piece_starts(block, self.special)
        ends = np.append(starts[1:], len(block.data))
        distinct, example, which = np.unique(
            hash_spans(block.data, starts, ends), return_index=True, return_inverse=True
        )
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = block.data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)
            texts = [raw[s:e].decode("utf-8", "replace") for s, e in spans]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            first = np.concatenate(self.first)
            self.first = [first, first[-1] + np.cumsum(sizes)]
            self.ids = [np.concatenate(self.ids), np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))]
            self.places = np.insert(self.places, at[new], np.arange(len(new)) + len(first) - 1)
            self.keys = np.insert(self.keys, at[new], distinct[new])
            at = np.searchsorted(self.keys, distinct)
        self.first, self.ids = [np.concatenate(self.first)], [np.concatenate(self.ids)]
        return self.places[at][which], self.first[0], self.ids[0], np.searchsorted(starts, block.offsets)


@cache
def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file."""
    return PieceEncoder(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``n_bytes`` and ``n_tokens`` of its whole text.

    No special tokens are added, and a special token's string inside a text is
    that token, as the tokenizer has it by default.  A null text counts 0.
    """

    def counts(block: TextBlock):
        places, first, _, pieces = encoder(tokenizer_path).encode(block)
        return np.diff(block.offsets), row_sums(first[places + 1] - first[places], pieces)

    return add_text_columns(docs, text, keep, "n_bytes long, n_tokens long", counts, ENCODED_BYTES)
