"""Find and remove long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes holds an anchor: of its short substrings, the one
with the smallest hash.  Equal strings have equal anchors at equal places, so
only text around anchors that occur twice has to be compared.  What stands around
them is sorted with a suffix array: strings that agree from the anchor on are
neighbours there, and those of them that agree before the anchor too are repeats.

Contexts that are equal as a whole are counted and sorted once, so thousands of
copies cost as little as one.  An anchor with very many different contexts has them
dealt to several groups; these count their distinct strings, and the counts are
added up to find the strings that repeat only across groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, temporary_tables
from .suffix_array import suffix_array
from .text_arrays import TextBlock, hash_spans, mix
from .text_columns import add_text_columns

LENGTH = 200
ANCHOR = 40
REACH = LENGTH - ANCHOR  # how far an anchor can stand from the start of its string
SYMBOL_BYTES = 40
GROUP_CONTEXTS = 10_000
# What is broadcast: so many anchors, or so many places within texts.  More are joined by a shuffle.
BROADCAST_ANCHORS = 2_000_000
BROADCAST_PLACES = 1_000_000
_POSITION = np.uint64(0xFFFFFFFF)
_DOC = ["_id", "_hash"]


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def find_anchors(block: TextBlock) -> list[pa.Array]:
    """For each text, lists of anchors: hash, hash of the context, place, and the first and last string that has it."""
    data, offsets = block.data, block.offsets
    first = place = last = np.zeros(0, np.int64)
    anchor = context = np.zeros(0, np.uint64)
    if len(data) >= LENGTH:
        at = np.arange(len(data) - ANCHOR + 1)
        hashes = hash_spans(data, at, at + ANCHOR)
        smallest = _window_minimum((hashes & ~_POSITION) | at.astype(np.uint64), REACH + 1)
        counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
        place = (smallest[starts] & _POSITION).astype(np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
        runs = np.flatnonzero(new)
        place, first, last = place[runs], starts[runs], starts[np.append(runs[1:], len(starts))[: len(runs)] - 1]
        anchor = hashes[place]
        shape = ((place - first) << 32 | last - first).astype(np.uint64)
        context = mix(hash_spans(data, first, last + LENGTH) + mix(shape))
    edges = np.searchsorted(first, offsets)
    begin = np.repeat(offsets[:-1], np.diff(edges))
    columns = [anchor.view(np.int64), context.view(np.int64), place - begin, first - begin, last - begin]
    return [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(c)) for c in columns]


def _symbols(rows: np.ndarray) -> np.ndarray:
    """The order of each stretch of ``SYMBOL_BYTES`` bytes among all of them, row by row."""
    words = np.ascontiguousarray(rows).view(">u8").astype(np.uint64).reshape(-1, SYMBOL_BYTES // 8)
    order = np.lexsort(words.T[::-1])
    new = np.ones(len(words), np.int64)
    new[1:] = (words[order[1:]] != words[order[:-1]]).any(axis=1)
    ranks = np.empty(len(words), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks.reshape(len(rows), -1)


def count_strings(
    anchors: np.ndarray, contexts: list[bytes], before: np.ndarray, strings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How many contexts each string stands in, and whether this is the first: a row for each context, a column for each string.

    ``contexts`` are distinct; ``before`` is the anchor's place in each, ``strings`` the number of strings.
    """
    m = len(contexts)
    left, right = np.zeros((m, REACH), np.uint8), np.zeros((m, LENGTH), np.uint8)
    for i, (text, at) in enumerate(zip(contexts, before.tolist(), strict=True)):
        raw = np.frombuffer(text, np.uint8)
        left[i, :at] = raw[:at][::-1]
        right[i, : len(raw) - at] = raw[at : at + LENGTH]
    blocks = _symbols(right)
    _, kind = np.unique(anchors, return_inverse=True)
    text = np.hstack([kind[:, None] + blocks.max(initial=0) + 1, blocks, np.zeros((m, 1), np.int64)])
    order = np.array(suffix_array(text.ravel().tolist()), np.int64)
    order = order[order % text.shape[1] == 0] // text.shape[1]
    # neighbours agree on so many bytes from the anchor on
    same = right[order[1:]] == right[order[:-1]]
    common = np.where(same.all(axis=1), LENGTH, same.argmin(axis=1))
    common[kind[order[1:]] != kind[order[:-1]]] = -1
    place = np.arange(1, REACH + 1, dtype=np.uint64)
    heads = np.zeros((m, REACH + 1), np.uint64)
    np.cumsum(mix(left.astype(np.uint64) + place * np.uint64(0x9E3779B97F4A7C15)), axis=1, out=heads[:, 1:])
    counts, leads = np.zeros((m, REACH + 1), np.int64), np.zeros((m, REACH + 1), bool)
    for o in range(REACH + 1):
        stretch = np.empty(m, np.uint64)
        stretch[order] = np.concatenate([[0], np.cumsum(common < LENGTH - o)])
        own = np.flatnonzero((before >= o) & (before - o < strings))
        _, lead, which, times = np.unique(
            mix(stretch[own]) + heads[own, o], return_index=True, return_inverse=True, return_counts=True
        )
        counts[own, before[own] - o] = times[which]
        leads[own[lead], before[own[lead]] - o] = True
    return counts, leads


def _listed_strings(contexts: list[bytes], before: np.ndarray, counts: np.ndarray, listed: np.ndarray) -> pa.Array:
    """For each context, its ``listed`` strings: number, the anchor's place in them, 128-bit hash and count."""
    row, string = np.nonzero(listed)
    begins = np.cumsum([0, *map(len, contexts)])
    data, at = np.frombuffer(b"".join(contexts), np.uint8), begins[row] + string
    hashes = [hash_spans(d, at, at + LENGTH).view(np.int64) for d in (data, ~data)]
    columns = [string, before[row] - string, *hashes, counts[row, string]]
    edges = pa.array(np.searchsorted(row, np.arange(len(contexts) + 1)), pa.int32())
    names = ["string", "offset", "hash", "hash2", "n"]
    return pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays([pa.array(c) for c in columns], names))


def _runs(found: np.ndarray) -> tuple[list, list]:
    """First and last column of each run of true values, for each row."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    at = np.searchsorted(row, np.arange(1, len(found)))
    return [x.tolist() for x in np.split(begin, at)], [x.tolist() for x in np.split(end - 1, at)]


def _small(rows: DataFrame, places: str) -> DataFrame:
    """A broadcast hint for a stored table of texts, if its lists ``places`` are small enough together."""
    total = rows.agg(F.sum(F.size(places))).first()[0] or 0
    return F.broadcast(rows) if total <= BROADCAST_PLACES else rows


def repeated_spans(docs: DataFrame, text: str) -> DataFrame:
    """(_id, _hash, firsts, lasts): the first and last repeated string of each run in each text that has any.

    ``docs`` has ``_id`` and ``_hash``, which together name a text.
    """
    keys = {k: F.col(k) for k in _DOC}
    lists = "array<long>"
    found = add_text_columns(
        docs, text, keys, f"anchor {lists}, context {lists}, place {lists}, first {lists}, last {lists}", find_anchors
    )
    stored = materialize(found.where(F.size("anchor") > 0), "text-anchors")
    again = stored.select(F.explode("anchor").alias("anchor")).groupBy("anchor").count().where("count > 1")
    again = materialize(again.select("anchor"), "repeated-anchors")
    each = stored.select(*_DOC, F.inline(F.arrays_zip("anchor", "context", "place", "first", "last")))
    again = F.broadcast(again) if again.count() <= BROADCAST_ANCHORS else again
    places = materialize(each.join(again, "anchor"), "anchor-places")
    example = F.min(F.struct(*_DOC, "place", "first", "last")).alias("_at")
    contexts = places.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("copies"), example)
    contexts = materialize(contexts, "anchor-contexts")
    # an anchor whose contexts are all equal needs no comparison
    parts = F.ceil(F.col("count") / GROUP_CONTEXTS).alias("parts")
    mixed = contexts.groupBy("anchor").count().where("count > 1").select("anchor", parts)
    compared = contexts.join(mixed, "anchor").select("anchor", "context", "parts", "_at.*")
    asked = F.collect_list(F.struct("anchor", "context", "parts", "place", "first", "last")).alias("_asked")
    asked = compared.groupBy(*_DOC).agg(asked)
    asked = materialize(asked, "context-places")

    def cut(block: TextBlock, columns: list[pa.Array]):
        out = []
        for r, own in enumerate(columns[0].to_pylist()):
            raw = block.text(r)
            out.append([raw[a["first"] : a["last"] + LENGTH] for a in own])
        return [out]

    texts = docs.join(_small(asked, "_asked"), _DOC).dropDuplicates(_DOC)
    texts = add_text_columns(texts, text, {"_asked": F.col("_asked")}, "_raw array<binary>", cut, reads={"_a": F.col("_asked")})
    texts = texts.select(F.inline(F.arrays_zip("_asked", "_raw"))).select("_asked.*", "_raw")
    texts = materialize(texts, "context-texts")
    groups = -(-texts.count() // GROUP_CONTEXTS) or 1

    def compare(table: pa.Table) -> pa.Table:
        anchor, parts, place, first, last = (table.column(c).to_numpy() for c in ("anchor", "parts", "place", "first", "last"))
        raw = table.column("_raw").to_pylist()
        counts, leads = count_strings(anchor, raw, place - first, last - first + 1)
        begin, end = _runs(counts > 1)
        return pa.table(
            {
                "anchor": table.column("anchor"),
                "context": table.column("context"),
                "begin": pa.array(begin, pa.list_(pa.int64())),
                "end": pa.array(end, pa.list_(pa.int64())),
                "strings": _listed_strings(raw, place - first, counts, leads & (parts > 1)[:, None]),
            }
        )

    part = F.pmod(F.xxhash64("context"), "parts")
    dealt = texts.withColumn("_group", F.pmod(F.xxhash64("anchor", part), F.lit(groups)))
    strings = "array<struct<string: long, offset: long, hash: long, hash2: long, n: long>>"
    compared = dealt.groupBy("_group").applyInArrow(
        compare, f"anchor long, context long, begin {lists}, end {lists}, strings {strings}"
    )
    compared = materialize(compared, "compared-contexts")
    # a string that is single in its group repeats if another group has it too
    listed = compared.select("anchor", "context", F.inline("strings"))
    same = ["anchor", "offset", "hash", "hash2"]
    shared = listed.groupBy(*same).agg(F.count(F.lit(1)).alias("groups")).where("groups > 1")
    across = listed.where("n = 1").join(shared, same).groupBy("anchor", "context").agg(F.collect_list("string").alias("_s"))
    across = across.select(
        "anchor",
        "context",
        F.array_sort(F.filter("_s", lambda x: ~F.array_contains("_s", x - 1))).alias("begin"),
        F.array_sort(F.filter("_s", lambda x: ~F.array_contains("_s", x + 1))).alias("end"),
    )
    copied = contexts.where("copies > 1").select(
        "anchor", "context", F.array(F.lit(0).cast("long")).alias("begin"), F.array(F.col("_at.last") - F.col("_at.first")).alias("end")
    )
    repeats = compared.where(F.size("begin") > 0).drop("strings").unionByName(across)
    repeats = repeats.join(copied.select("anchor", "context"), ["anchor", "context"], "left_anti")
    spans = places.join(repeats.unionByName(copied), ["anchor", "context"])
    spans = spans.select(*_DOC, "first", F.inline(F.arrays_zip("begin", "end")))
    span = F.struct((F.col("first") + F.col("begin")).alias("first"), (F.col("first") + F.col("end")).alias("last"))
    return spans.groupBy(*_DOC).agg(F.array_sort(F.collect_set(span)).alias("spans"))


def remove_repeats(
    docs: DataFrame, keep: dict[str, Column], key: str = "doc_id", text: str = "text", as_text: bool = False
) -> DataFrame:
    """``keep`` for every row with what is left of its text without repeated strings.

    Each byte is removed that is covered by a string of ``LENGTH`` bytes which also starts
    anywhere else in ``docs``, in the same text or another; strings are judged on the given
    texts, and lie within one text.  ``kept`` is the rest as bytes, or with ``as_text`` as a string
    without the parts of characters that a cut can leave; ``n_removed`` and ``n_spans`` count the
    removed bytes and runs.  A null text is empty.
    """
    named = {"_id": F.coalesce(F.col(key).cast("string"), F.lit("")), "_hash": F.xxhash64(text)}
    rows = docs.select(F.col(text).cast("string").alias("_text"), *[c.alias(n) for n, c in named.items()])
    with temporary_tables(docs.sparkSession):
        spans = materialize(repeated_spans(rows, "_text"), "repeated-spans", lasting=True)

    def remove(block: TextBlock, columns: list[pa.Array]):
        kept, removed, runs = [], [], []
        for r, own in enumerate(columns[0].to_pylist()):
            raw, parts, at, n = block.text(r), [], 0, 0
            end = -1
            for s in own or ():
                if s["first"] > end:
                    parts.append(raw[at : s["first"]])
                    n += 1
                end = at = max(end, s["last"] + LENGTH)
            parts.append(raw[at:])
            kept.append(b"".join(parts))
            removed.append(len(raw) - len(kept[-1]))
            runs.append(n)
        return np.diff(block.offsets), removed, runs, [k.decode("utf-8", "ignore") for k in kept] if as_text else kept

    whole = docs.select(*[c.alias(k) for k, c in keep.items()], F.col(text).alias("_text"), *[c.alias(n) for n, c in named.items()])
    joined = whole.join(_small(spans, "spans"), _DOC, "left")
    added = "n_bytes long, n_removed long, n_spans long, kept " + ("string" if as_text else "binary")
    return add_text_columns(joined, "_text", {k: F.col(k) for k in keep}, added, remove, reads={"_s": F.col("spans")})
