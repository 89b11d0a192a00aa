"""Distributed ranks and exact quantiles.

A window ordered over a whole table runs in one task.  Here every rank and
quantile is derived from the distinct values and their counts instead:

1. count rows per distinct value (partial aggregation, so repeated values
   shrink before the shuffle);
2. deal the distinct values to range partitions, so that each partition holds
   values that lie next to each other;
3. take running counts inside each partition and add how many rows the
   partitions before it hold, from the small table of partition totals.

The result gives, for each distinct value, how many values lie below it.
Average ranks and exact interpolated quantiles follow from that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def with_statistics(df: DataFrame, stats: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns of ``stats``, which has one row for each of ``groups``, or one row in all."""
    if not groups:
        return df.crossJoin(F.broadcast(stats))
    return df.join(stats, list(groups), "left").select(*df.columns, *[c for c in stats.columns if c not in groups])


def value_positions(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL values with their counts and positions.

    Returns ``(*groups, value, cnt, below, n)``: ``cnt`` rows hold the value,
    ``below`` rows of the group hold a smaller value and ``n`` rows of the
    group hold any value.
    """
    g = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("cnt"))
    # Stored with the partition's number, as ranges that are drawn again can differ.
    ranged = counts.repartitionByRange(*g, value).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "value-ranges")
    in_part = Window.partitionBy(*g, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*g, "_part").agg(F.sum("cnt").alias("_part_n"))
    # One row for each partition that holds values of the group.
    before = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g,
        "_part",
        F.coalesce(F.sum("_part_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_part_n").over(Window.partitionBy(*g)).alias("n"),
    )
    counted = ranged.withColumn("_below_in", F.coalesce(F.sum("cnt").over(in_part), F.lit(0)))
    return counted.join(offsets, [*g, "_part"]).select(
        *g, value, "cnt", (F.col("_offset") + F.col("_below_in")).alias("below"), "n"
    )


def _ranks(positions: DataFrame, rank_col: str) -> list:
    return [(positions["below"] + (positions["cnt"] + F.lit(1)) / F.lit(2.0)).alias(rank_col), positions["n"].alias("_n")]


def _join_ranks(df: DataFrame, ranks: DataFrame, value: str, groups: list[str]) -> DataFrame:
    # Rows without a value match nothing; the spread keeps them from meeting on one join key.
    spread = F.when(F.col(value).isNull(), F.hash(df.columns[0])).otherwise(F.lit(0))
    spread_ranks = ranks.withColumn("_spread", F.lit(0))
    added = [c for c in ranks.columns if c not in groups and c != value]
    return df.withColumn("_spread", spread).join(spread_ranks, [*groups, value, "_spread"], "left").select(*df.columns, *added)


def average_rank(
    df: DataFrame,
    value: str,
    rank_col: str,
    pct_col: str | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the ascending average rank of ``value`` within ``groups``.

    Ties share the mean of their 1-based positions; ``pct_col`` (optional)
    divides the rank by the number of non-NULL values.  NULL stays NULL.
    """
    g = list(groups)
    pos = value_positions(df, value, g)
    out = _join_ranks(df, pos.select(*g, value, *_ranks(pos, rank_col)), value, g)
    if pct_col:
        out = out.withColumn(pct_col, F.col(rank_col) / F.col("_n"))
    return out.drop("_n")


def rank_columns(df: DataFrame, values: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Add ``<value>_rank`` for each of ``values``, all ranked in one pass (see ``average_rank``)."""
    g = list(groups)
    entries = [F.struct(F.lit(v).alias("_column"), F.col(v).cast("double").alias("_value")) for v in values]
    pos = value_positions(df.select(*g, F.inline(F.array(*entries))), "_value", [*g, "_column"])
    out = df
    for v in values:
        ranks = pos.where(F.col("_column") == v).select(*g, F.col("_value").alias(v), _ranks(pos, f"{v}_rank")[0])
        out = _join_ranks(out, ranks, v, g)
    return out


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], groups: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group.

    The quantile at ``q`` of ``n`` sorted values ``x0..x(n-1)`` interpolates
    at position ``q * (n - 1)``, as pandas and NumPy do by default.  Without
    groups the result has one row per ``q``, with NULL when there are no
    values; with groups, groups without values have no row.
    """
    g = list(groups)
    spark = df.sparkSession
    qdf = spark.createDataFrame([(float(q),) for q in qs], "q double")
    pos = value_positions(df, value, g)
    h = F.col("q") * (F.col("n") - F.lit(1))
    cand = pos.crossJoin(F.broadcast(qdf)).withColumns(
        {"_h": h, "_lo": F.floor(h), "_hi": F.ceil(h), "_end": F.col("below") + F.col("cnt")}
    )
    hit_lo = (F.col("below") <= F.col("_lo")) & (F.col("_lo") < F.col("_end"))
    hit_hi = (F.col("below") <= F.col("_hi")) & (F.col("_hi") < F.col("_end"))
    picked = (
        cand.where(hit_lo | hit_hi)
        .groupBy(*g, "q")
        .agg(
            F.max(F.when(hit_lo, F.col(value))).alias("_vlo"),
            F.max(F.when(hit_hi, F.col(value))).alias("_vhi"),
            F.max(F.col("_h") - F.col("_lo")).alias("_frac"),
        )
        .select(*g, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("value"))
    )
    if g:
        return picked
    return qdf.join(picked, "q", "left")


def quantile_row(
    df: DataFrame, value: str, qs: Sequence[float], names: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """The exact quantiles ``qs`` as columns ``names``: one row, or one for each of ``groups`` with values."""
    q = exact_quantiles(df, value, qs, groups)
    return q.groupBy(*groups).agg(
        *[F.max(F.when(F.col("q") == F.lit(float(x)), F.col("value"))).alias(n) for x, n in zip(qs, names, strict=True)]
    )


# Relative rank error of ``approx_quantiles``: 1 / APPROX_ACCURACY of the count.
APPROX_ACCURACY = 1_000


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles ``(q, value)`` from a bounded-memory sketch.

    Each value is an input value whose rank is within ``n / accuracy`` of
    ``q x (n - 1)``; NULL when there are no values.  Unlike
    ``exact_quantiles`` the memory per task does not grow with the number of
    distinct values, so this suits very large task sets; cut-offs may move
    slightly, which only changes labels of tasks between the exact and the
    approximate value.
    """
    spark = df.sparkSession
    qdf = spark.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "_i int, q double")
    sketch = df.agg(F.percentile_approx(value, [float(q) for q in qs], accuracy).alias("_v"))
    return qdf.crossJoin(sketch).select("q", F.col("_v")[F.col("_i")].alias("value"))
