"""Exact nearest neighbours by inner product with vector approximations.

Every block keeps, beside its vectors, the cell of each component: one of 16
ranges that hold similar numbers of the block's values, four bits each.  A search
scans the cells first, which bounds every score from both sides.  It then reads the
exact vectors in the order of their highest possible score, and stops when no
unread one can reach the last place of the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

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

CELLS = 16
QUERY_ROWS = 512
# How many exact vectors are read at once.
READ_ROWS = 64


def _query_block(table: pa.Table) -> dict[str, np.ndarray]:
    return {"ids": table["id"].to_numpy(), "x": matrix(table["x"])}


def cell_block(table: pa.Table) -> dict[str, np.ndarray]:
    """Vectors with their cells: two codes a byte, and the smallest and largest value of each cell."""
    x = matrix(table["x"])
    marks = np.quantile(x, np.linspace(0, 1, CELLS + 1)[1:-1], axis=0, method="lower").astype(np.int64)
    codes = np.zeros(x.shape, np.uint8)
    for mark in marks:
        codes += x >= mark
    low, high = (np.zeros((CELLS, x.shape[1]), np.int64) for _ in range(2))
    for c in range(CELLS):
        inside = codes == c
        low[c] = np.where(inside, x, np.iinfo(np.int64).max).min(axis=0)
        high[c] = np.where(inside, x, np.iinfo(np.int64).min).max(axis=0)
        low[c], high[c] = (np.where(inside.any(axis=0), v, 0) for v in (low[c], high[c]))
    even = np.pad(codes, ((0, 0), (0, x.shape[1] % 2)))
    return {"ids": table["id"].to_numpy(), "x": x, "cells": even[:, ::2] | even[:, 1::2] << 4, "low": low, "high": high}


def score_bounds(q: np.ndarray, block: dict) -> tuple[np.ndarray, np.ndarray]:
    """The least and the most that each query's score with each vector of the block can be, from cells alone."""
    packed, low, high = block["cells"], block["low"].astype(float), block["high"].astype(float)
    d = q.shape[1]
    codes = np.stack([packed & 15, packed >> 4], axis=2).reshape(len(packed), -1)[:, :d]
    at = np.arange(d)
    low, high = low[codes, at], high[codes, at]
    up, down = np.maximum(q, 0).astype(float), np.minimum(q, 0).astype(float)
    # more than rounding can change, if numbers are too large for exact sums
    slack = 1e-12 * (abs(q).astype(float) @ np.maximum(abs(low), abs(high)).max(axis=0, initial=0))[:, None]
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


def nearest_in(queries: dict, blocks: Iterator[dict], k: int) -> Iterator[dict[str, np.ndarray]]:
    """The ``k`` best other rows of all ``blocks`` for each query."""
    q, own = queries["x"], queries["ids"]
    best = TopLists(len(q), k)
    for block in blocks:
        ids = block["ids"]
        least, most = score_bounds(q, block)
        itself = own[:, None] == ids
        least[itself] = most[itself] = -np.inf
        if len(ids) >= k:
            reached = np.maximum(best.least, -np.partition(-least, k - 1, axis=1)[:, k - 1])
        else:
            reached = best.least
        vectors = None
        lists, scores, found = [], [], []
        for i in range(len(q)):
            unread = np.flatnonzero((most[i] >= reached[i]) & (most[i] > -np.inf))
            unread = unread[np.argsort(-most[i, unread], kind="stable")]
            read = np.zeros(0, np.int64)
            for start in range(0, len(unread), READ_ROWS):
                if len(read) >= k and np.partition(read, -k)[-k] > most[i, unread[start]]:
                    break
                if vectors is None:
                    vectors = block["x"]
                at = unread[start : start + READ_ROWS]
                exact = inner_products(q[i : i + 1], vectors[at])[0]
                read = np.append(read, exact)
                scores.append(exact)
                found.append(ids[at])
                lists.append(np.full(len(at), i))
        if lists:
            best.add(*(np.concatenate(v) for v in (lists, scores, found)))
    yield {"query_id": own[best.lists], "vec_id": best.ids, "score": best.scores}


def nearest_neighbours(
    rows: DataFrame, key: Column, vector: Column, is_query: Column, k: int = 20, scale: int = 64
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner products with each query, itself left out.

    ``is_query`` is a condition on ``id``, the row's key; all rows are candidates.  Scores are those of
    ``floor(scale * component)``; smaller ids come first at a tie.  Rows without a usable vector take
    no part, and repeated ids count once (see ``grid_vectors``).  An empty table gives no rows.
    """
    vectors = grid_vectors(rows, key, vector, scale)
    # A row with over k smaller ids of the same vector is never among the best k of another one.
    copies = Window.partitionBy("x").orderBy("id")
    items = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "x")
    asked = vectors.where(is_query).select("id", "x")
    found = search_blocks(
        make_blocks(asked, dealt_evenly(asked, QUERY_ROWS), _query_block),
        make_blocks(items, dealt_evenly(vectors, BLOCK_ROWS), cell_block),
        lambda queries, blocks: nearest_in(queries, blocks, k),
        "query_id long, vec_id long, score long",
    )
    return best_of(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score")
