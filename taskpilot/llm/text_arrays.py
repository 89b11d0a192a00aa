"""Vectorised text primitives for Arrow batches.

A batch of texts is one byte buffer with row offsets.  Words, lines and word
shingles are found and hashed with NumPy over whole blocks, so per-row
Python work is not needed.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_MULT = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_TABLE = _TABLE.copy()
_LOWER_TABLE[65:91] = _TABLE[97:123]

# The six ASCII white-space bytes: space, \t, \n, \v, \f and \r.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
# Everything but ASCII letters, digits and bytes of longer characters.
NON_WORD = np.ones(256, bool)
NON_WORD[48:58] = NON_WORD[128:] = False
NON_WORD[LETTER] = False


@dataclass
class TextBlock:
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes, and where each text starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``block_bytes``; a longer text has a block of its own."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offs, data = column.buffers()
    offsets = np.frombuffer(offs, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def spans(block: TextBlock, separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs without separator bytes: starts, ends, and the first run of each text (one more at the end)."""
    inside = ~separators[block.data]
    n = len(inside)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = block.offsets[:-1][block.offsets[:-1] < n]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _MULT), ("down", pow(_MULT, -1, 1 << 64))):
            p = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``lower`` takes A-Z as a-z.  Starts ascend."""
    out = np.empty(len(starts), np.uint64)
    table = _LOWER_TABLE if lower else _TABLE
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, base + BLOCK_BYTES)))
        top = int(ends[i:j].max())
        up, down = _powers(top - base + 1)
        sums = np.zeros(top - base + 1, np.uint64)
        np.cumsum(table[data[base:top]] * up[: top - base], out=sums[1:])
        s = starts[i:j] - base
        out[i:j] = mix((sums[ends[i:j] - base] - sums[s]) * down[s])
        i = j
    return out


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` words in each text, and each text's first run.

    A text with fewer words gives one run of all its words; one without words gives none.
    """
    counts = np.diff(first)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], n)
    end = np.repeat(first[1:], n)
    h = np.full(len(at), 7, np.uint64)
    for k in range(width):
        there = at + k < end
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        h = np.where(there, mix(h * np.uint64(_MULT) + word), h)
    return h, begins


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each item, from the rows' first items."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values."""
    total = np.concatenate([np.zeros(1, np.result_type(values.dtype, np.int64)), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def char_counts(block: TextBlock) -> np.ndarray:
    """Code points before each byte (one more entry than bytes)."""
    return np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])


def repeated(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, value): whether it occurs twice or more, and whether an equal one came earlier."""
    keys = mix(values + rows.astype(np.uint64) * np.uint64(_MULT))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return twice, later
