"""Integer vectors in blocks, and searches of query blocks against all blocks.

Vectors are rounded to an integer grid, so inner products are exact and every
machine gives the same order.  A block holds a few thousand vectors as NumPy
arrays in one binary column.  ``search_blocks`` deals each query block to shards of
item blocks; a task reads its shard block by block and keeps only its best rows.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import materialize

BLOCK_ROWS = 4096
SHARD_BLOCKS = 32
# Up to this size every integer is a double, so sums of products are exact in floating point.
EXACT = 2.0**53


def is_finite_vector(vector: Column) -> Column:
    """True if a vector and all its components are neither null, NaN nor infinite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(math.inf)))
    return F.coalesce(finite, F.lit(False))


def grid_vectors(rows: DataFrame, key: Column, vector: Column, scale: int, label: Column | None = None) -> DataFrame:
    """(id, x, label), stored: each component as ``floor(scale * component)``.

    Rows with a null id, a vector that is null or not finite or, if ``label`` is given, a null
    label are left out.  Of several rows with one id the one with the smallest vector counts, and
    only vectors of the most frequent length (the longer at a tie) take part.
    """
    wanted = is_finite_vector(vector) & key.isNotNull()
    if label is not None:
        wanted &= label.isNotNull()
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))).cast("long"))
    kept = rows.where(wanted).select(
        key.cast("long").alias("id"), x.alias("x"), (F.lit(0) if label is None else label).cast("long").alias("label")
    )
    single = kept.groupBy("id").agg(F.min(F.struct("x", "label")).alias("row")).select("id", "row.x", "row.label")
    return of_usual_length(materialize(single, "grid-vectors"))


def of_usual_length(vectors: DataFrame) -> DataFrame:
    """The vectors ``x`` of the most frequent length."""
    lengths = vectors.groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size("x") == usual["length"]) if usual else vectors


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays as one binary value; the vectors ``x`` take the smallest integer type that holds them."""
    x = arrays["x"]
    fits = [t for t in (np.int16, np.int32) if abs(x).max(initial=0) <= np.iinfo(t).max]
    out = io.BytesIO()
    np.savez(out, **{**arrays, "x": x.astype(fits[0]) if fits else x})
    return out.getvalue()


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of ``a`` and ``b``; they must fit in a long."""
    most = float(abs(a).max(initial=0)) * float(abs(b).max(initial=0)) * max(1, a.shape[1])
    if most < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def make_blocks(rows: DataFrame, number: Column, build: Callable[[pa.Table], dict[str, np.ndarray]]) -> DataFrame:
    """(block, payload), stored: the arrays that ``build`` makes of the rows with one ``number``."""

    def one(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "payload": pa.array([pack(build(table))], pa.binary())})

    dealt = rows.withColumn("block", number.cast("long"))
    return materialize(dealt.groupBy("block").applyInArrow(one, "block long, payload binary"), "vector-blocks")


def dealt_evenly(rows: DataFrame, block_rows: int) -> Column:
    """A block number for each row, so that blocks hold about ``block_rows`` of them."""
    return F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(rows.count() / block_rows))))


def search_blocks(
    queries: DataFrame,
    items: DataFrame,
    search: Callable[[dict, Iterator[dict]], Iterable[dict[str, np.ndarray]]],
    schema: str,
) -> DataFrame:
    """What ``search`` gives for each query block and shard of item blocks.

    ``search`` gets the query block and an iterator over the shard's blocks, so it can
    carry its best rows from one to the next.  A task holds one shard at most.
    """
    n_queries = queries.agg(F.max("block")).first()[0]
    n_items = items.agg(F.max("block")).first()[0]
    declared = StructType.fromDDL(schema)
    if n_queries is None or n_items is None:
        return queries.sparkSession.createDataFrame([], declared)
    shards = n_items // SHARD_BLOCKS + 1
    shard_numbers = F.sequence(F.lit(0), F.lit(shards - 1))
    query_numbers = F.sequence(F.lit(0), F.lit(n_queries))
    task = F.col("query") * shards + F.col("shard")
    asked = queries.select(F.col("block").alias("query"), F.explode(shard_numbers).alias("shard"), F.lit(-1).alias("at"), "payload")
    read = items.select(
        F.explode(query_numbers).alias("query"), F.pmod("block", F.lit(shards)).alias("shard"), F.col("block").alias("at"), "payload"
    )
    both = asked.union(read).select(task.cast("int").alias("task"), "at", "payload")
    dealt = both.repartitionById((n_queries + 1) * shards, F.col("task")).sortWithinPartitions("task", "at")
    arrow = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["task"].to_pylist(), b["at"].to_pylist(), b["payload"], strict=True))
        for _, part in groupby(rows, key=lambda row: row[0]):
            blocks = ((at, np.load(io.BytesIO(payload.as_py()))) for _, at, payload in part)
            at, first = next(blocks)
            if at < 0:  # otherwise no query was dealt to this block number
                for found in search(first, (block for _, block in blocks)):
                    yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in arrow], schema=arrow)

    return dealt.mapInArrow(run, declared)


class TopLists:
    """The ``size`` best (score, id) of several lists: higher scores first, then smaller ids."""

    def __init__(self, lists: int, size: int):
        self.size = size
        self.lists, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))
        # the score that a further row must reach; none while a list has room
        self.least = np.full(lists, -np.inf)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Put rows on the lists with these numbers."""
        if not len(lists):
            return
        all_lists = np.concatenate([self.lists, lists])
        all_scores, all_ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((all_ids, -all_scores, all_lists))
        sorted_lists = all_lists[order]
        place = np.arange(len(order)) - np.searchsorted(sorted_lists, sorted_lists)
        kept = order[place < self.size]
        self.lists, self.scores, self.ids = all_lists[kept], all_scores[kept], all_ids[kept]
        last = order[place == self.size - 1]
        self.least[all_lists[last]] = all_scores[last]


def best_of(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The ``size`` best rows for each of ``keys`` with their ``rank``: higher ``score`` first, then smaller ``vec_id``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
