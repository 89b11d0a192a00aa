"""Document fingerprints from spot signatures.

A spot signature is a common word (the anchor) with the chain of content
words that follows it.  Navigation, markup and small edits hold few of them,
so the set of a text's signatures marks what it says.  Fingerprints are
compared by the Jaccard similarity of their sets; sets whose sizes alone
rule out a wanted similarity are never compared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import NON_WORD, TextBlock, hash_spans, mix, row_of, spans, text_blocks

CHAIN = 2

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was on are as with be by this from or at have not an which "
    "le la les de des du et un une en que qui dans pour est sur avec au pas par "
    "der die das und ist von zu den mit dem ein eine nicht im auf für sich auch es "
    "el los las del y una con por su para se al lo como más"
).split()


@cache
def _anchors() -> np.ndarray:
    words = [w.encode() for w in dict.fromkeys(COMMON_WORDS)]
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    return np.sort(hash_spans(data, ends - [len(w) for w in words], ends))


def signature_sets(block: TextBlock) -> list[np.ndarray]:
    """Each text's sorted distinct signatures.

    A text without any signature gets a single one, of all its bytes; an empty
    text gets none.
    """
    starts, ends, first = spans(block, NON_WORD)
    words = hash_spans(block.data, starts, ends, lower=True)
    common = _anchors()
    is_anchor = common[np.minimum(np.searchsorted(common, words), len(common) - 1)] == words
    content = np.flatnonzero(~is_anchor)
    anchors = np.flatnonzero(is_anchor)
    rows = row_of(first)
    found, following = words[anchors], np.searchsorted(content, anchors)
    chained = np.zeros(len(anchors), bool)
    for k in range(CHAIN):
        at = np.minimum(following + k, max(len(content) - 1, 0))
        there = (following + k < len(content)) & (rows[content[at]] == rows[anchors]) if len(content) else chained
        if k == 0:
            chained = there
        found = np.where(there, mix(found * np.uint64(0x9E3779B97F4A7C15) + (words[content[at]] if len(content) else 0)), found)
    anchors, found = anchors[chained], (found[chained] >> np.uint64(32)).astype(np.uint32)
    bounds = np.searchsorted(anchors, first)
    sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for r in range(block.rows):
        if not len(sets[r]) and block.offsets[r + 1] > block.offsets[r]:
            sets[r] = np.frombuffer(hashlib.sha256(block.text(r)).digest()[:4], np.uint32)
    return sets


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets; 0 without a comparison when their sizes keep it under ``at_least``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < at_least * large:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (small + large - both)


def _write(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def read_fingerprint(fingerprint: str) -> np.ndarray:
    """The sorted signatures in a fingerprint string."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def _sets_of(texts: list[str]) -> Iterator[np.ndarray]:
    for block in text_blocks(pa.array(texts, pa.large_string())):
        yield from signature_sets(block)


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal rows into ordered buckets of neighbours: (bucket, halo, key, text), sorted in each partition.

    Buckets cover ranges of ``key`` (null first).  Each bucket ends with a copy of
    the first rows of the next one (``halo``), the last with those of the first.
    Only bucket bounds and first keys reach the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("_order"),
        F.col(key).cast("long").alias("_key"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"),
    )
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx("_order", [i / buckets for i in range(1, buckets)], 20 * buckets)).first()[0]
    bounds = sorted(set(bounds or []))

    def bucket(lo: int, hi: int):
        """Number of bounds that are not above the key, by halving."""
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.col("_order") < F.lit(bounds[mid]), bucket(lo, mid)).otherwise(bucket(mid + 1, hi))

    rows = rows.withColumn("_bucket", bucket(0, len(bounds)))
    heads = rows.groupBy("_bucket").agg(F.min("_order")).collect()
    heads = sorted((b, k) for b, k in heads)
    before = {k: heads[i - 1][0] for i, (_, k) in enumerate(heads)}
    own = F.struct(F.col("_bucket").alias("bucket"), F.lit(False).alias("halo"))
    if not heads:
        return rows.select("_bucket", F.lit(False).alias("_halo"), "_key", "_text")
    previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_order")]
    copies = F.when(
        previous.isNotNull(), F.array(own, F.struct(previous.alias("bucket"), F.lit(True).alias("halo")))
    ).otherwise(F.array(own))
    dealt = rows.select(F.explode(copies).alias("_at"), "_order", "_key", "_text")
    dealt = dealt.select(F.col("_at.bucket").alias("_bucket"), F.col("_at.halo").alias("_halo"), "_order", "_key", "_text")
    return (
        dealt.repartition("_bucket")
        .sortWithinPartitions("_bucket", "_halo", "_order", "_text")
        .select("_bucket", "_halo", "_key", "_text")
    )


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited form of it, and compare them.

    The edited form ends with the next text's beginning: the last
    floor(n_chars / 2) code points give way to as many of the next row's first
    (or all), by ascending ``key``; the row after the last is the first.  Rows
    with equal keys follow each other by text.  ``near_edited`` and ``near_next``
    are the likeness of the fingerprint to the edited form's and to the next
    row's.  A null text is empty; two empty texts are alike.
    """

    def compare(batches):
        held = None
        for batch in batches:
            buckets, halos, keys, texts = (c.to_pylist() for c in batch.columns)
            sizes = np.cumsum([len(t) for t in texts])
            at = 0
            while at < len(texts):
                end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + (1 << 20), "right"))
                end = min(max(end, at + 1), len(texts))
                rows = list(zip(buckets[at:end], halos[at:end], keys[at:end], texts[at:end], strict=True))
                found = list(_sets_of(texts[at:end]))
                at = end
                rows = [*([held[0]] if held else []), *rows]
                found = [*([held[1]] if held else []), *found]
                held = (rows[-1], found[-1])
                pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
                edited = []
                for i in pairs:
                    own, half = rows[i][3], len(rows[i][3]) // 2
                    edited.append(own[: len(own) - half] + rows[i + 1][3][:half])
                if not pairs:
                    continue
                changed = list(_sets_of(edited))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([rows[i][2] for i in pairs], pa.int64()),
                        "n_chars": pa.array([len(rows[i][3]) for i in pairs], pa.int64()),
                        "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                        "fingerprint": [_write(found[i]) for i in pairs],
                        "edited_fingerprint": [_write(c) for c in changed],
                        "near_edited": [likeness(found[i], c) for i, c in zip(pairs, changed, strict=True)],
                        "near_next": [likeness(found[i], found[i + 1]) for i in pairs],
                    }
                )

    return with_next_text(docs, key, text).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )

