"""Language identification with hyperdimensional letter-trigram profiles.

Each letter has a fixed random vector of +1 and -1.  A trigram's vector is
the product of its letters' vectors, each rotated by its place, and a text's
vector is the sum over its trigrams.  A language's prototype is the sum of
its labelled texts' vectors; a text gets the language whose prototype has
the highest cosine with it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import TextBlock, char_counts, text_blocks
from .text_columns import add_text_columns

DIMENSIONS = 512
UNKNOWN = "und"
MAX_LANGUAGES = 10_000
_LETTER_IDS = 1021
_BLOCK = 1 << 18


@cache
def _letter_ids() -> np.ndarray:
    """0 for characters that are no letters, else 1 to 1021 by the lower-case code point."""
    ids = np.zeros(0x110000, np.int32)
    for cp in range(0x110000):
        c = chr(cp)
        if c.isalpha():
            ids[cp] = 1 + ord(c.lower()[0]) % _LETTER_IDS
    return ids


@cache
def _letter_vectors() -> list[np.ndarray]:
    """The letters' vectors, rotated for the first, second and third place."""
    v = np.random.default_rng(7).integers(0, 2, (_LETTER_IDS + 1, DIMENSIONS), dtype=np.int8) * 2 - 1
    return [np.roll(v, k, axis=1) for k in (2, 1, 0)]


def text_vectors(block: TextBlock) -> np.ndarray:
    """One bundled trigram vector for each text; zeros where there is no letter."""
    code = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ids = _letter_ids()[code]
    bounds = char_counts(block)[block.offsets]
    # a word boundary before and after each text, and one for each run of other characters
    ids = np.insert(ids, np.repeat(bounds, 2), 0)
    bounds = bounds + 2 * np.arange(len(bounds)) + 1
    row = np.searchsorted(bounds, np.arange(len(ids)), "right") - 1
    keep = np.ones(len(ids), bool)
    keep[1:] = (ids[1:] != 0) | (ids[:-1] != 0) | (row[1:] != row[:-1])
    ids, row = ids[keep], row[keep]
    there = np.flatnonzero(np.bincount(ids, minlength=_LETTER_IDS + 1))
    dense = np.zeros(_LETTER_IDS + 1, np.int64)
    dense[there] = np.arange(len(there))
    d, n = dense[ids], len(there)
    gram = (d[:-2] * n + d[1:-1]) * n + d[2:]
    same = (row[:-2] == row[2:]) & (row[:-2] >= 0) & (row[:-2] < block.rows) & (ids[1:-1] != 0)
    gram, row = gram[same], row[:-2][same]
    out = np.zeros((block.rows, DIMENSIONS), np.float32)
    if not len(gram):
        return out
    if n**3 <= 1 << 22:
        grams = np.flatnonzero(np.bincount(gram, minlength=n**3))
        index = np.zeros(n**3, np.int64)
        index[grams] = np.arange(len(grams))
        gram = index[gram]
    else:
        grams, gram = np.unique(gram, return_inverse=True)
    first, second, third = _letter_vectors()
    for i in range(0, len(grams), 1 << 14):
        g = grams[i : i + (1 << 14)]
        vectors = (first[there[g // (n * n)]] * second[there[g // n % n]] * third[there[g % n]]).astype(np.float32)
        part = (gram >= i) & (gram < i + len(g))
        for r in range(0, block.rows, 256):
            own = part & (row >= r) & (row < r + 256)
            many = min(256, block.rows - r)
            counts = np.bincount((row[own] - r) * len(g) + gram[own] - i, minlength=many * len(g))
            out[r : r + many] += counts.reshape(many, len(g)).astype(np.float32) @ vectors
    return out


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One prototype vector for each language label of ``docs``; rows with a null label teach nothing.

    Tasks send one partial sum for each language, so what reaches the driver is
    bounded by the number of languages (``MAX_LANGUAGES``, else an error).
    """

    def sums(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for block in text_blocks(batch.column(0), _BLOCK):
                vectors = text_vectors(block).astype(np.float64)
                own = np.array(labels[block.first : block.last], object)
                for label in set(own):
                    found[label] = found.get(label, 0) + vectors[own == label].sum(axis=0)
        if found:
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([k for k in found for _ in range(DIMENSIONS)], pa.string()),
                    "place": pa.array(np.tile(np.arange(DIMENSIONS, dtype=np.int32), len(found))),
                    "total": pa.array(np.concatenate(list(found.values()))),
                }
            )

    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(text).cast("string"), F.col(lang).cast("string"))
    parts = labelled.mapInArrow(sums, "lang string, place int, total double")
    rows = parts.groupBy("lang", "place").agg(F.sum("total").alias("total")).limit(MAX_LANGUAGES * DIMENSIONS + 1)
    table = rows.toPandas()
    if len(table) > MAX_LANGUAGES * DIMENSIONS:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    return {
        k: g.sort_values("place")["total"].to_numpy() for k, g in sorted(table.groupby("lang"), key=lambda x: x[0])
    }


def identify_language(
    docs: DataFrame, prototypes: dict[str, np.ndarray], keep: dict[str, Column], text: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score`` (the cosine, 0 to 1).

    A null text, one without letters, and every text when nothing was learned
    give ``und`` and 0.  Equal cosines go to the first label in order.
    """
    names = list(prototypes)
    unit = np.array([v / max(np.linalg.norm(v), 1e-9) for v in prototypes.values()]).reshape(-1, DIMENSIONS)
    unit = unit.T.astype(np.float32)

    def predict(block: TextBlock):
        if not names:
            return [UNKNOWN] * block.rows, np.zeros(block.rows)
        vectors = text_vectors(block)
        size = np.linalg.norm(vectors, axis=1)
        cosine = vectors @ unit / np.maximum(size, 1e-9)[:, None]
        best = cosine.argmax(axis=1)
        labels = [names[b] if s else UNKNOWN for b, s in zip(best, size, strict=True)]
        return labels, np.clip(np.where(size > 0, cosine.max(axis=1), 0), 0, 1).astype(float)

    return add_text_columns(docs, text, keep, "lang_pred string, score double", predict, _BLOCK)
