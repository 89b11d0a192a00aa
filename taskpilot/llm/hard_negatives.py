"""Hard negatives for contrastive training, from lists that clusters of anchors share.

Anchors that point the same way form a cluster.  No member's score with a vector can
exceed what the angle to the cluster's centre, less the cluster's spread, allows.  So
each block of vectors is sorted by this bound once for the whole cluster, and every
member walks the list until no later vector can enter its result.  A first walk finds
the anchors' positives, a second one the negatives that are hard next to each positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .vector_blocks import (
    BLOCK_ROWS,
    TopLists,
    best_of,
    dealt_evenly,
    grid_vectors,
    inner_products,
    make_blocks,
    matrix,
    search_blocks,
)

# Cluster centres are fitted on at most so many anchors; every anchor is then assigned to one.
FIT_ANCHORS = 4096
MOST_CLUSTERS = 256
CLUSTER_ANCHORS = 64
# Larger clusters are split, and each part has lists of its own.
GROUP_ANCHORS = 512
# How many vectors of a list are scored at once.
WALK_ROWS = 512
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    length = np.linalg.norm(x, axis=-1, keepdims=True)
    return np.divide(x, length, out=np.zeros_like(x, float), where=length > 0)


def fit_centres(x: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Directions of ``clusters`` groups of vectors by spherical k-means; the first vectors are the start."""
    u = unit(x.astype(float))
    centres = u[:clusters].copy()
    for _ in range(rounds):
        nearest = (u @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, u)
        centres = np.where(abs(sums).sum(axis=1, keepdims=True) > 0, unit(sums), centres)
    return centres


def cluster_anchors(anchors: DataFrame) -> DataFrame:
    """The anchors with the number of their ``group``: a cluster, or a part of a large one."""
    clusters = min(MOST_CLUSTERS, anchors.count() // CLUSTER_ANCHORS + 1)
    fitted = anchors.orderBy(F.xxhash64("id"), "id").limit(FIT_ANCHORS).select("x").toArrow()
    if not len(fitted):
        return anchors.withColumn("group", F.lit(0))
    centres = fit_centres(matrix(fitted["x"]), clusters)

    @F.pandas_udf("int")
    def nearest(x: pd.Series) -> pd.Series:
        return pd.Series((np.stack(x) @ centres.T).argmax(axis=1) if len(x) else [], dtype="int32")

    assigned = materialize(anchors.withColumn("cluster", nearest("x")), "anchor-clusters")
    sizes = assigned.groupBy("cluster").count().orderBy("cluster").collect()  # a row for each cluster
    parts = [math.ceil(row["count"] / GROUP_ANCHORS) for row in sizes]
    firsts = np.cumsum([0, *parts[:-1]]).tolist()
    numbers = [(row["cluster"], first, n) for row, first, n in zip(sizes, firsts, parts, strict=True)]
    table = anchors.sparkSession.createDataFrame(numbers, "cluster int, first int, parts int")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    return assigned.join(F.broadcast(table), "cluster").select("id", "x", "label", (F.col("first") + part).alias("group"))


def _item_block(table: pa.Table) -> dict[str, np.ndarray]:
    return {"ids": table["id"].to_numpy(), "labels": table["label"].to_numpy(), "x": matrix(table["x"])}


def _anchor_block(table: pa.Table) -> dict[str, np.ndarray]:
    """Each anchor once, and its searches: which anchor, for which positive, within which scores."""
    ids, first, member = np.unique(table["id"].to_numpy(), return_index=True, return_inverse=True)
    searches = {c: table[c].to_numpy() for c in ("positive_id", "positive_score", "low", "high")}
    return {"ids": ids, "labels": table["label"].to_numpy()[first], "x": matrix(table["x"])[first], "member": member, **searches}


def walk_lists(anchors: dict, blocks: Iterator[dict], k: int, same_label: bool) -> Iterator[dict[str, np.ndarray]]:
    """The ``k`` best vectors of every search, with the anchor's label or with any other."""
    x, ids, labels, member, low, high = (anchors[c] for c in ("x", "ids", "labels", "member", "low", "high"))
    directions, length = unit(x.astype(float)), np.linalg.norm(x.astype(float), axis=1)
    centre = unit(directions.sum(axis=0))
    # a little wider, as angles near 0 are rounded to some 1e-8
    spread = np.arccos(np.clip(directions[length > 0] @ centre, -1, 1)).max(initial=0) + 1e-7
    best = TopLists(len(member), k)
    for block in blocks:
        y, item_ids, item_labels = block["x"], block["ids"], block["labels"]
        angle = np.arccos(np.clip(unit(y.astype(float)) @ centre, -1, 1))
        bound = np.linalg.norm(y.astype(float), axis=1) * np.cos(np.maximum(angle - spread, 0))
        order = np.argsort(-bound, kind="stable")
        for start in range(0, len(order), WALK_ROWS):
            at = order[start : start + WALK_ROWS]
            most = bound[at[0]] * length[member] + 1e-9 * abs(bound[at[0]]) * length[member]
            open_now = np.flatnonzero((most >= best.least) & (most >= low))
            if not len(open_now):
                break
            walking, place = np.unique(member[open_now], return_inverse=True)
            scores = inner_products(x[walking], y[at])[place]
            own = member[open_now]
            fits = (scores >= np.maximum(best.least, low)[open_now, None]) & (scores <= high[open_now, None])
            fits &= (labels[own, None] == item_labels[at]) == same_label
            fits &= ids[own, None] != item_ids[at]
            lists, found = np.nonzero(fits)
            best.add(open_now[lists], scores[lists, found], item_ids[at[found]])
    yield {
        "anchor_id": ids[member[best.lists]],
        "positive_id": anchors["positive_id"][best.lists],
        "positive_score": anchors["positive_score"][best.lists],
        "vec_id": best.ids,
        "score": best.scores,
    }


def whole_percent(score: Column, percent: int) -> Column:
    """``percent`` of a whole score, rounded down."""
    product = score * F.lit(percent)
    return F.call_function("div", product - F.pmod(product, F.lit(100)), F.lit(100))


FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def mine_hard_negatives(
    rows: DataFrame,
    key: Column,
    vector: Column,
    label: Column,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    An anchor's positives are the best rows of its own label.  A positive's negatives are the best rows of
    other labels whose scores lie within ``window`` percent of the positive's.  ``is_anchor`` is a condition on
    ``id``, the row's key.  Scores are inner products of ``floor(scale * component)``; smaller ids come first at a
    tie.  Rows with a null label or no usable vector take no part, repeated ids count once (see
    ``grid_vectors``), and an empty table gives no rows.
    """
    vectors = grid_vectors(rows, key, vector, scale, label)
    items = make_blocks(vectors, dealt_evenly(vectors, BLOCK_ROWS), _item_block)
    anchors = materialize(cluster_anchors(vectors.where(is_anchor)), "anchor-groups")

    any_score = {"positive_id": F.lit(0), "positive_score": F.lit(0), "low": F.lit(LOWEST), "high": F.lit(HIGHEST)}
    first = make_blocks(anchors.withColumns({c: v.cast("long") for c, v in any_score.items()}), F.col("group"), _anchor_block)
    same = search_blocks(first, items, lambda a, blocks: walk_lists(a, blocks, positives, True), FOUND)
    chosen = best_of(same, ["anchor_id"], positives).select(
        F.col("anchor_id").alias("id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )

    # the smallest and the largest whole score within the window
    limits = {"low": -whole_percent(-F.col("positive_score"), window[0]), "high": whole_percent(F.col("positive_score"), window[1])}
    second = make_blocks(anchors.join(chosen, "id").withColumns(limits), F.col("group"), _anchor_block)
    others = search_blocks(second, items, lambda a, blocks: walk_lists(a, blocks, negatives, False), FOUND)
    ranked = best_of(others, ["anchor_id", "positive_id", "positive_score"], negatives)
    return ranked.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
