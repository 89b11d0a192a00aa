"""Quality rules: text measures, and a hashed n-gram classifier trained on labelled rows.

The classifier is a logistic regression over hashed words and hashed
character trigrams, each by its share of the text.  Its score is calibrated
on labelled rows it was not trained on, so one fixed threshold applies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import (
    TextBlock,
    char_counts,
    hash_spans,
    mix,
    repeated,
    row_of,
    row_sums,
    shingles,
    spans,
)
from .text_columns import add_text_columns

BUCKETS = 1 << 15  # of words, and as many of character trigrams
TRAINING_ROWS = 4_000
THRESHOLD = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WIDTH = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True
# Texts' shares are small numbers; the scale lets the weights stay small.
_SCALE = 30.0


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature, and the calibration's slope and intercept."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, block: TextBlock) -> np.ndarray:
        """Calibrated probability of good quality for each text."""
        total = np.zeros(block.rows)
        for features, first in _features(block):
            sums = row_sums(self.weights[features], first)
            total += _SCALE * sums / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.intercept, -30, 30)))


def _features(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of each text's words and of its character trigrams, with each text's first."""
    starts, ends, first = spans(block)
    words = (hash_spans(block.data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    b = block.data.astype(np.uint64)
    grams = mix(b[:-2] << np.uint64(16) | b[1:-1] << np.uint64(8) | b[2:]) if len(b) > 2 else b[:0]
    grams = BUCKETS + (grams % np.uint64(BUCKETS)).astype(np.int64)
    # trigrams that reach into the next text count for neither
    begin, end = block.offsets[:-1], np.maximum(block.offsets[1:] - 2, block.offsets[:-1])
    at = np.concatenate([[0], np.cumsum(end - begin)])
    index = np.arange(at[-1]) + np.repeat(begin - at[:-1], end - begin)
    return [(words, first), (grams[index], at)]


def text_measures(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts for each text: words, code points in words, symbols, repeated lines, and words in repeated windows."""
    starts, ends, first = spans(block)
    chars = char_counts(block)
    line_starts, line_ends, line_first = spans(block, _NEWLINE)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines, line_rows = hash_spans(block.data, line_starts[filled], line_ends[filled]), row_of(line_first)[filled]
    _, later = repeated(lines, line_rows)
    windows, begins = shingles(hash_spans(block.data, starts, ends), first, REPEAT_WIDTH)
    rows = row_of(begins)
    twice, _ = repeated(windows, rows)
    at = (np.arange(len(windows)) - begins[rows] + first[rows])[twice]
    edge = np.zeros(len(starts) + REPEAT_WIDTH + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + REPEAT_WIDTH, -1)
    covered = (np.cumsum(edge)[: len(starts)] > 0).astype(np.int64)
    return {
        "n_words": np.diff(first),
        "word_chars": row_sums(chars[ends] - chars[starts], first),
        "n_symbols": row_sums(_SYMBOL[block.data].astype(np.int64), block.offsets),
        "n_dup_lines": np.bincount(line_rows[later], minlength=block.rows),
        "n_repeat_words": row_sums(covered, first),
    }


def _labelled_features(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int):
    """Sparse features of at most ``rows`` labelled texts, ordered by a hash of the key."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
    sample = known.agg(F.max(F.col(label).cast("int")).alias("_label"))
    sample = sample.orderBy(F.xxhash64(F.col("_key").cast("string")), "_key").limit(rows)

    def sparse(block: TextBlock):
        own = [([], []) for _ in range(block.rows)]
        for features, first in _features(block):
            for r in range(block.rows):
                f, n = np.unique(features[first[r] : first[r + 1]], return_counts=True)
                own[r][0].append(f)
                own[r][1].append(_SCALE * n / max(n.sum(), 1))
        numbers = [np.concatenate(f).astype(np.int32).tobytes() for f, _ in own]
        return numbers, [np.concatenate(v).astype(np.float32).tobytes() for _, v in own]

    # at most ``rows`` keys and labels are broadcast
    texts = docs.select(F.col(key).alias("_of"), F.col(text).alias("_text"))
    rows_in = texts.join(F.broadcast(sample), F.col("_of") == F.col("_key"))
    keep = {"order": F.xxhash64(F.col("_of").cast("string")), "label": F.col("_label")}
    found = add_text_columns(rows_in, "_text", keep, "features binary, shares binary", sparse)
    return found.limit(2 * rows).toArrow().sort_by([("order", "ascending"), ("features", "ascending")])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all values of a binary column, read where they are."""
    values = column.combine_chunks()
    _, places, data = values.buffers()
    places = np.frombuffer(places, np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data[int(places[0]) : int(places[-1])], kind)


def _fit(index, shares, row, y, rounds: int = 80, rate: float = 0.15, decay: float = 1e-4):
    """Full-batch logistic regression with Adam steps."""
    w, b = np.zeros(2 * BUCKETS), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for t in range(1, rounds + 1):
        z = np.bincount(row, w[index] * shares, minlength=len(y)) + b
        miss = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
        g = np.append(np.bincount(index, miss[row] * shares, minlength=len(w)) / len(y) + decay * w, miss.mean())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        step = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
        w, b = w - step[:-1], b - step[-1]
    return w


def _calibrate(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities (smoothed labels, Newton steps)."""
    good = y.sum()
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (len(y) - good + 2))
    x, beta = np.column_stack([z, np.ones(len(z))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta), -5, 5)
    return float(beta[0]), float(beta[1])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Train on at most ``rows`` labelled texts, a fifth of them for calibration.

    ``labels`` has 1 for good and 0 for bad texts by ``key``; rows with a null
    key or label are left out, and the higher of repeated labels counts.  With
    fewer than two labels of either kind, every text scores 1.
    """
    table = _labelled_features(docs, labels, key, text, label, rows)
    y = (table.column("label").to_numpy() > 0).astype(float)
    if min(y.sum(), len(y) - y.sum()) < 2:
        return QualityModel(np.zeros(2 * BUCKETS), 0.0, 30.0)
    sizes = pc.binary_length(table.column("features")).to_numpy() // 4
    row = np.repeat(np.arange(len(y), dtype=np.int32), sizes)
    index, shares = _joined(table.column("features"), np.int32), _joined(table.column("shares"), np.float32)
    del table
    held = np.zeros(len(y), bool)
    for kind in (0, 1):
        held[np.flatnonzero(y == kind)[::5]] = True
    used = ~held[row]
    w = _fit(index[used], shares[used], (np.cumsum(~held) - 1)[row[used]], y[~held])
    z = np.bincount(row, w[index] * shares, minlength=len(y))
    del index, shares
    pa.default_memory_pool().release_unused()
    return QualityModel(w, *_calibrate(z[held], y[held]))


def judge_quality(docs: DataFrame, model: QualityModel, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """``keep``, the text measures, ``base_failed``, ``quality_score`` and ``kept`` for every row.

    A text fails the base rule with under 20 words, or with over 30 percent of
    its words in windows of 8 words that occur twice.  Others are kept when the
    model gives good quality at least an even chance.  A null text is empty.
    """

    def judge(block: TextBlock):
        measures = text_measures(block)
        n, again = measures["n_words"], measures["n_repeat_words"]
        failed = (n < MIN_WORDS) | (100 * again > MAX_REPEATED_PERCENT * n)
        score = model.probability(block)
        return [*measures.values(), pa.array(failed), score, pa.array(~failed & (score >= THRESHOLD))]

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    added = ", ".join(f"{n} long" for n in names) + ", base_failed boolean, quality_score double, kept boolean"
    return add_text_columns(docs, text, keep, added, judge)
