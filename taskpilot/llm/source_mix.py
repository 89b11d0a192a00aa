"""Mix sources to target weights by fitting each source's word budget.

Sources share a budget by weight, none above a number of times its own size.
What a source's whole copies leave of its target is filled by documents chosen
by their exact length: documents are counted by length, most lengths give
their share, and a bounded knapsack over the lengths left fits the rest.  Which
documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .text_arrays import TextBlock, spans
from .text_columns import add_text_columns

MAX_SOURCES = 100_000
MAX_COPIES = 2
EXACT_WORDS = 1 << 16  # of a budget, at least so many words are fitted by the knapsack
BUCKET_ROWS = 1_000
_CELL = ["_source", "_no_source", "size"]


def word_sizes(docs: DataFrame, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """``keep`` with ``size``: the words in each whole text (null: 0)."""

    def count(block: TextBlock):
        return [np.diff(spans(block)[2])]

    return add_text_columns(docs, text, keep, "size long", count)


def source_targets(sizes: dict, weights: tuple, share: float, most: int = MAX_COPIES) -> dict:
    """Words to take from each source: ``share`` of all by weight, at most ``most`` times its size.

    Weights repeat over the sources by code point, null last; what a full source can't take
    goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, targets, open_now = share * sum(sizes.values()), {}, names
    while open_now:
        per_weight = left / sum(weight[s] for s in open_now)
        full = [s for s in open_now if per_weight * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: per_weight * weight[s] for s in open_now}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_now = [s for s in open_now if s not in targets]
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come as near below ``budget`` as possible.

    Every length gives its share first.  If what is left can't be filled, as after the shares of
    short documents there is no room for a long one, the shares leave more to the knapsack.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    taken = fit_shares(lengths, counts, budget, budget / total * counts)
    if lengths @ taken < budget:
        room = max(EXACT_WORDS, 2 * int(lengths.max()))
        freer = fit_shares(lengths, counts, budget, max(0, budget - room) / total * counts)
        if lengths @ freer > lengths @ taken:
            return freer
    return taken


def fit_shares(lengths: np.ndarray, counts: np.ndarray, budget: int, share: np.ndarray) -> np.ndarray:
    """``share`` documents of each length, rounded down, and what a bounded knapsack adds to them within ``budget``."""
    taken = np.floor(share).astype(np.int64)
    rest = budget - int(lengths @ taken)
    # one more of the lengths that lost most by rounding, while much is left
    order = np.argsort(taken - share, kind="stable")
    order = order[(taken < counts)[order] & (lengths > 0)[order]]
    more = order[np.cumsum(lengths[order]) <= rest - max(EXACT_WORDS, budget - int(lengths @ share))]
    taken[more] += 1
    rest -= int(lengths[more].sum())
    # bounded knapsack: bit w of ``reach`` says whether w words can be had
    reach, mask, steps = 1, (1 << (rest + 1)) - 1, []
    for i in np.argsort(lengths, kind="stable"):
        length, free, part = int(lengths[i]), int(counts[i] - taken[i]), 1
        if not length:
            continue
        free = min(free, rest // length)
        while free and not reach >> rest & 1:
            n = min(part, free)
            wider = (reach | reach << n * length) & mask
            if wider != reach:
                steps.append((i, n, n * length, reach))
            reach, free, part = wider, free - n, part * 2
        if length > rest or reach >> rest & 1:
            break
    at = reach.bit_length() - 1
    for i, n, words, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= words
    return taken


def plan_mix(sized: DataFrame, source: str, order: str, weights: tuple, share: float) -> DataFrame:
    """What to take of each (source, size): ``copies`` of all, and one more where the hash ``order`` is up to ``cut``.

    ``sized`` has ``size`` and is read a few times.  Only the sources' totals reach the
    driver (more than ``MAX_SOURCES`` are an error).
    """
    spark = sized.sparkSession
    rows = sized.select(
        F.coalesce(source, F.lit("")).alias("_source"), F.col(source).isNull().alias("_no_source"), "size", F.col(order).alias("_order")
    )
    cells = rows.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("n"))
    totals = cells.groupBy("_source", "_no_source").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
    found = totals.limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes = {None if r._no_source else r._source: int(r.words) for r in found}
    targets = source_targets(sizes, weights, share)
    table = [
        (s or "", s is None, sizes[s], float(t), int(t // sizes[s]) if sizes[s] else 0) for s, t in targets.items()
    ]
    by_source = spark.createDataFrame(table, "_source string, _no_source boolean, source_size long, target double, copies int")

    def choose(part: pa.Table) -> pa.Table:
        # one row for each distinct length of the source
        part = part.sort_by("size")
        target, copies, words = (part[c][0].as_py() for c in ("target", "copies", "source_size"))
        take = fit_budget(part["size"].to_numpy(), part["n"].to_numpy(), round(target - copies * words))
        return part.set_column(part.column_names.index("take"), "take", pa.array(take, pa.int64()))

    joined = cells.join(F.broadcast(by_source), ["_source", "_no_source"]).withColumn("take", F.lit(0).cast("long"))
    plan = materialize(joined.groupBy("_source", "_no_source").applyInArrow(choose, joined.schema), "mix-plan")
    # the take-th smallest hash of each cell: first its bucket of hashes, then the hash within
    split = plan.where((F.col("take") > 0) & (F.col("take") < F.col("n"))).select(*_CELL, "n", "take")
    unit = F.col("_order") / F.lit(2.0**64) + 0.5
    bucket = F.floor(unit * F.ceil(F.col("n") / BUCKET_ROWS)).alias("_bucket")
    ordered = rows.join(split, _CELL).select(*_CELL, "take", "_order", bucket)
    counted = ordered.groupBy(*_CELL, "take", "_bucket").agg(F.count(F.lit(1)).alias("_here"))
    upto = F.sum("_here").over(Window.partitionBy(*_CELL).orderBy("_bucket"))
    edge = counted.withColumn("_upto", upto).where((F.col("_upto") >= F.col("take")) & (F.col("_upto") - F.col("_here") < F.col("take")))
    edge = edge.select(*_CELL, "_bucket", (F.col("take") - F.col("_upto") + F.col("_here")).cast("int").alias("_nth"))
    hashes = ordered.drop("take").join(edge, [*_CELL, "_bucket"]).groupBy(*_CELL, "_nth")
    cuts = hashes.agg(F.array_sort(F.collect_list("_order")).alias("_all"))
    cuts = cuts.select(*_CELL, F.element_at("_all", F.col("_nth")).alias("_cut"))
    whole = F.when(F.col("take") >= F.col("n"), F.lit(2**63 - 1)).otherwise(F.col("_cut"))
    return plan.join(cuts, _CELL, "left").select(*_CELL, "source_size", "target", "copies", whole.alias("cut"))


def mix_sources(
    docs: DataFrame,
    keep: dict[str, Column],
    weights: tuple = (3, 1, 2),
    share: float = 1.5,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 13,
) -> DataFrame:
    """``keep`` for every row with ``size``, ``source_size``, ``target`` and ``times`` (how often the mix takes it).

    The choice follows a hash of ``seed`` and ``key``, so reruns agree.  Rows that share
    key, source and size are taken alike.  A document is taken at most twice.
    """
    slim = {"_from": F.col(source).cast("string"), "_rank": F.xxhash64(F.lit(seed), F.col(key).cast("string"))}
    sized = materialize(word_sizes(docs, slim, text), "document-sizes")
    plan = plan_mix(sized, "_from", "_rank", weights, share)
    rows = word_sizes(docs, keep | slim, text).withColumns(
        {"_source": F.coalesce("_from", F.lit("")), "_no_source": F.col("_from").isNull()}
    )
    more = F.coalesce((F.col("_rank") <= F.col("cut")).cast("int"), F.lit(0))
    return rows.join(plan, _CELL).select(*keep, "size", "source_size", "target", (F.col("copies") + more).alias("times"))
