"""Link texts whose word-shingle sets have a high Jaccard similarity.

The top of the search is laid out over the cluster.  Sets are classed by size,
and each class cuts the space of hashes into one region more than the hashes in
which two linked sets can differ; so linked sets have the same content in some
region, and that content is a key they share.  Sets connected by keys form a
family.  A family's sets go through a signature tree, which finds the links.  In a
large family each set first goes with those of its commonest key; then those of each
key do whose sets are not all connected by then.

Sets of several hundred shingles have more regions than are needed: of
``REGION_KEYS`` regions, at least one agrees but for a chance of about one in a
billion for each link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, temporary_tables
from .graph import connected_components
from .signature_tree import SignatureTree
from .text_arrays import TextBlock, hash_spans, mix, shingles, spans
from .text_columns import add_text_columns

REGION_KEYS = 48
SIZE_STEP = 1.25
BLOCK_SETS = 4096
BROADCAST_ROWS = 2_000_000  # of 8 bytes each; more are joined by a shuffle


def shingle_sets(block: TextBlock, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes (A-Z as a-z)."""
    starts, ends, first = spans(block)
    found, at = shingles(hash_spans(block.data, starts, ends, lower=True), first, width)
    return [np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def set_hash(own: np.ndarray) -> int:
    """One signed 64-bit hash for a whole set."""
    return int(mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))])).view(np.int64)[0])


def _classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest size of each size class, and its number of regions."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, math.floor(low[-1] * SIZE_STEP)))
    largest = np.array(low[1:]) - 1
    differ = 2 * largest * (100 - percent) // (100 + percent)
    # one region to spare, should the only equal one be empty
    return np.array(low[:-1]), differ + 1 + (differ > 2)


def region_keys(own: np.ndarray, percent: int, classes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Keys that a set shares with every set it can be linked to, equal sets aside."""
    low, regions = classes
    n = len(own)
    # a set this small is linked to equal sets only
    if n * (100 - percent) < percent and (n + 1) * percent > 100 * n:
        return np.zeros(0, np.uint64)
    mine = int(np.searchsorted(low, n, "right")) - 1
    above = int(np.searchsorted(low, 100 * n // percent, "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own), dtype=np.uint64)])
    keys = []
    for c in range(mine, above + 1):
        r = int(regions[c])
        used = min(r, REGION_KEYS)
        edges = np.array([(i << 64) // r for i in range(1, used + 1) if i < r], np.uint64)
        at = np.concatenate([[0], np.searchsorted(own, edges), [n] if used == r else []]).astype(np.int64)
        content = sums[at[1:]] - sums[at[:-1]]
        label = np.arange(len(content), dtype=np.uint64) + np.uint64(c << 20)
        salt = mix(label * np.uint64(0x9E3779B97F4A7C15))
        found = mix(content + salt)
        filled = at[1:] > at[:-1]
        keys.append(found if r <= 3 else found[filled])
        most = min(100 * n // percent, int(low[c + 1]) - 1)  # size of the largest set of this class that can be linked
        if used == r > 3 and filled.sum() <= (n + most) * (100 - percent) // (100 + percent):
            # Each filled region may hold a difference.  In one of them it is a single hash, so leave out each in turn.
            region = np.repeat(np.arange(r), np.diff(at))
            keys.append(mix(content[region] - mix(own) + salt[region]))
    return np.concatenate(keys)


def _small(rows: DataFrame) -> DataFrame:
    """A broadcast hint for a stored table of keys, if it is small enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _families(keyed: DataFrame, shared: DataFrame) -> DataFrame:
    """(set_hash, family) of sets that share keys with others, by way of each key's smallest set."""
    edges = keyed.join(shared, "key").select("a", F.col("set_hash").alias("b"))
    return connected_components(edges).toDF("set_hash", "family")


def _large_family_keys(filled: DataFrame, large: DataFrame, shared: DataFrame) -> DataFrame:
    """(key, set_hash) of the sets in ``large`` and the keys they share.

    Sets are picked before their keys are laid out, so that the join handles a row for each text, not for each key.
    """
    picked = filled.select("set_hash", "keys").join(_small(large), "set_hash")
    rows = picked.select("set_hash", F.explode("keys").alias("key")).join(shared, "key").select("key", "set_hash").distinct()
    return materialize(rows, "large-family-keys")


def _commonest_key_groups(rows: DataFrame) -> DataFrame:
    """(set_hash, group, part): each set once, with those of its commonest key.

    What exceeds ``BLOCK_SETS`` is cut into blocks.  Two sets of the key are in all its blocks, so that
    copies in different blocks are mostly linked by way of them.
    """
    keys = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("set_hash").alias("low"), F.max("set_hash").alias("high"))
    best = rows.join(keys, "key").groupBy("set_hash").agg(F.max(F.struct("n", "key", "low", "high")).alias("b"))
    part = F.pmod(F.hash("set_hash"), F.ceil(F.col("b.n") / BLOCK_SETS).cast("int")).cast("string")
    own = best.select("set_hash", F.col("b.key").alias("group"), part.alias("part"), "b.low", "b.high")
    ends = own.select(F.explode(F.array("low", "high")).alias("set_hash"), "group", "part")
    return own.select("set_hash", "group", "part").union(ends).distinct()


def _open_key_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """(set_hash, group, part): the sets of each key that are not all in one of ``components`` yet.

    What exceeds ``BLOCK_SETS`` is cut into blocks that meet in pairs.
    """
    placed = rows.join(components.toDF("set_hash", "_root"), "set_hash", "left")
    root = F.coalesce("_root", "set_hash")
    keys = placed.groupBy("key").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("_blocks"), F.min(root).alias("_low"), F.max(root).alias("_high")
    )
    blocks = keys.where(F.col("_low") < F.col("_high")).select("key", "_blocks")
    own = F.pmod(F.hash("set_hash"), F.col("_blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1), lambda j: F.concat_ws("-", F.least(own, j), F.greatest(own, j))
    )
    return rows.join(blocks, "key").select("set_hash", F.col("key").alias("group"), F.explode(pairs).alias("part"))


def link_documents(
    docs: DataFrame,
    keep: dict[str, Column],
    width: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
    with_root: bool = False,
) -> DataFrame:
    """``keep`` for every row with ``n_shingles`` and ``component_id``.

    Two texts link when their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``; the component is the smallest ``key`` reachable by links.  A text
    with fewer words has all of them as its one shingle.  A text without words, or null, has
    an empty set and is linked with nothing.  ``with_root`` adds ``_root``, which names the group of
    linked sets even where groups share a key (null without words).
    """
    classes = _classes(percent)

    def describe(block: TextBlock):
        found = shingle_sets(block, width)
        keys = [region_keys(s, percent, classes).view(np.int64) for s in found]
        return [len(s) for s in found], [set_hash(s) for s in found], keys

    added = "n_shingles long, set_hash long, keys array<long>"
    rows = materialize(add_text_columns(docs, text, keep | {"_key": F.col(key)}, added, describe), "shingle-keys")
    filled = rows.where("n_shingles > 0")
    keyed = filled.select("set_hash", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_hash").alias("a"), F.max("set_hash").alias("_last"))
    shared = materialize(shared.where(F.col("a") < F.col("_last")).select("key", "a"), "shared-keys")
    families = _families(keyed, shared)

    def tokens(block: TextBlock):
        found = shingle_sets(block, width)
        return [len(s) for s in found], [set_hash(s) for s in found], [s.tobytes() for s in found]

    sets = add_text_columns(docs, text, {}, "n long, set_hash long, tokens binary", tokens)
    members = sets.join(_small(families), "set_hash").dropDuplicates(["set_hash"])

    def link(table: pa.Table) -> pa.Table:
        names = table.column("set_hash").to_numpy()
        own = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]
        links = np.array(SignatureTree(own, percent).find_links(), np.int64).reshape(-1, 2)
        return pa.table({"a": names[links[:, 0]], "b": names[links[:, 1]]})

    stored = materialize(members, "shingle-sets")

    def links_in(groups: DataFrame) -> DataFrame:
        return groups.groupBy("group", "part").applyInArrow(link, "a long, b long")

    # The stored sets know their family, so those of small families go to their group without a join.
    sizes = stored.groupBy("family").count().where(F.col("count") > BLOCK_SETS)
    large = materialize(sizes.select("family"), "large-families")
    small = stored.join(F.broadcast(large), "family", "left_anti")
    links = links_in(small.select("set_hash", "tokens", F.col("family").alias("group"), F.lit("").alias("part")))
    if not large.isEmpty():
        crowded = stored.join(F.broadcast(large), "family", "left_semi").select("set_hash", "tokens")
        large_keys = _large_family_keys(filled, materialize(crowded.select("set_hash"), "large-family-sets"), shared)
        first = materialize(links_in(_commonest_key_groups(large_keys).join(crowded, "set_hash")), "first-links")
        later = _open_key_groups(large_keys, connected_components(first)).join(crowded, "set_hash")
        links = links.union(first).union(links_in(later))
    components = connected_components(links).toDF("set_hash", "_root")
    by_set = filled.groupBy("set_hash").agg(F.min("_key").alias("_first"))
    rooted = by_set.join(components, "set_hash", "left").withColumn("_root", F.coalesce("_root", "set_hash"))
    smallest = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    by_set = rooted.join(smallest, "_root").select("set_hash", "component_id", "_root")
    names = ["_root"] if with_root else []
    found = filled.join(by_set, "set_hash").select(*keep, "n_shingles", "component_id", *names)
    alone = rows.where("n_shingles = 0").select(
        *keep, "n_shingles", F.col("_key").alias("component_id"), *[F.lit(None).cast("long").alias(n) for n in names]
    )
    return found.union(alone)


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the row of the smallest ``key`` from each group of linked texts.

    Rows without a key can't be told apart, so they all stay.  Of a group's rows that share the kept key, one
    stays.  Rows are told apart by key and text, so unrelated texts with the same key do not affect each other.
    """
    # numbered, so that no column of ``docs`` has a name that is used here
    columns, docs = docs.columns, docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    key, text = (f"c{columns.index(c)}" for c in (key, text))
    names = {"_id": F.col(key), "_hash": F.xxhash64(text)}
    with temporary_tables(docs.sparkSession):
        linked = link_documents(docs, names, width, percent, key, text, with_root=True)
        linked = materialize(linked, "linked-documents", lasting=True)
    same = (F.col(key) == F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    others = linked.where(F.col("_id") != F.col("component_id")).select("_id", "_hash").distinct()
    others = materialize(others, "linked-copies")
    rest = docs.join(_small(others), same, "left_anti")
    # texts without words are linked to nothing but themselves
    first = linked.where(F.col("_id") == F.col("component_id")).withColumn("_alone", F.when(F.col("_root").isNull(), F.col("_hash")))
    group = ["_id", "_root", "_alone"]
    again = first.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.min("_hash").alias("_kept")).where("n > 1")
    again = materialize(again, "repeated-keys")
    if again.isEmpty():
        return rest.toDF(*columns)
    match = [F.col(f"f.{c}").eqNullSafe(F.col(f"a.{c}")) for c in group]
    members = first.alias("f").join(again.alias("a"), match).select("f._id", "f._hash").distinct()
    members = materialize(members, "repeated-rows")
    once = rest.join(_small(members), same, "left_anti")
    kept = again.select("_id", F.col("_kept").alias("_hash"))
    one = rest.join(_small(kept), same, "left_semi").withColumn("_text_hash", F.xxhash64(text))
    return once.unionByName(one.dropDuplicates([key, "_text_hash"]).drop("_text_hash")).toDF(*columns)
