"""Data-quality profiles and audits of the stage tables.

Every profile is one aggregate over the table (all columns at once) whose
single result row is turned into rows by ``stack``; nothing is collected
and no column is scanned twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType

from .. import settings as S
from ..functions.ranking import exact_quantiles
from .cleaning import row_digests

NUMERIC_TYPES = (LongType, IntegerType, ShortType, DoubleType, FloatType)


def missing(c: Column, is_float: bool) -> Column:
    """NULL, or NaN for floating columns."""
    return (c.isNull() | F.isnan(c)) if is_float else c.isNull()


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _stack(one_row: DataFrame, entries: Sequence[tuple[str, Sequence[str]]], names: Sequence[str]) -> DataFrame:
    """Rows ``(label, *values)`` from columns of a one-row DataFrame."""
    return one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias(names[0]), *[F.col(c).alias(n) for c, n in zip(cols, names[1:], strict=True)])
                    for label, cols in entries
                ]
            )
        )
    )


def _pct(count: Column, total: Column, digits: int = 2) -> Column:
    """``100 x count / total`` rounded, 0 when there are no rows."""
    return F.coalesce(F.round(F.try_divide(F.lit(100.0) * count, total), digits), F.lit(0.0))


def missing_summary(df: DataFrame) -> DataFrame:
    """NULL (or NaN) count and percent of every column, most missing first."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(F.col(c), _is_float(df, c))).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    long = _stack(counts, [(c, [f"_m{i}", "_rows"]) for i, c in enumerate(cols)], ["column", "n_null", "rows"])
    return long.select("column", "n_null", _pct(F.col("n_null"), F.col("rows")).alias("pct_null")).orderBy(
        F.col("n_null").desc(), "column"
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_profile(df: DataFrame) -> DataFrame:
    """Type, missing count and percent, min, median and max of every numeric column."""
    cols = numeric_columns(df)
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(F.col(c), _is_float(df, c))).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.min(F.col(c).cast("double")).alias(f"_lo{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c).cast("double")).alias(f"_hi{i}") for i, c in enumerate(cols)],
    )
    long = _stack(
        stats,
        [(c, [f"_m{i}", "_rows", f"_lo{i}", f"_hi{i}"]) for i, c in enumerate(cols)],
        ["column", "n_null", "rows", "min", "max"],
    )
    values = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])).alias(
            "_v"
        )
    ).select("_v.column", "_v.v")
    values = values.where(~F.isnan("v"))
    medians = exact_quantiles(values, "v", [0.5], ["column"]).select("column", F.col("value").alias("median"))
    types = df.sparkSession.createDataFrame(
        [(c, df.schema[c].dataType.simpleString()) for c in cols], "column string, dtype string"
    )
    return (
        long.join(F.broadcast(types), "column")
        .join(medians, "column", "left")
        .select(
            "column",
            "dtype",
            "n_null",
            _pct(F.col("n_null"), F.col("rows")).alias("pct_null"),
            F.when(~F.isnan("min"), F.col("min")).alias("min"),
            "median",
            F.when(~F.isnan("max"), F.col("max")).alias("max"),
        )
    )


def rating_coverage(master: DataFrame, flags: Sequence[str] = ("has_expert_rating", "has_worker_rating")) -> DataFrame:
    """Count and share of true for each has-rating flag."""
    agg = master.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f)).alias(f"_t{i}") for i, f in enumerate(flags)])
    long = _stack(agg, [(f, [f"_t{i}", "_rows"]) for i, f in enumerate(flags)], ["flag", "n_true", "rows"])
    return long.select("flag", "n_true", F.try_divide(F.col("n_true").cast("double"), F.col("rows")).alias("share_true"))


def missing_patterns(master: DataFrame, required: Sequence[str] = S.ROI_REQUIRED_COLUMNS) -> DataFrame:
    """Tasks counted by the list of their missing required columns (none-missing tasks dropped).

    Out-of-range values do not count as missing.
    """
    names = F.concat_ws(
        ", ", *[F.when(missing(F.col(c), _is_float(master, c)), F.lit(c)) for c in required]
    )
    return (
        master.select(names.alias("missing"))
        .where(F.col("missing") != F.lit(""))
        .groupBy("missing")
        .agg(F.count(F.lit(1)).alias("n_tasks"))
        .orderBy(F.col("n_tasks").desc(), "missing")
    )


def histogram(values: DataFrame) -> DataFrame:
    """Equal-width bin counts of ``(measure, group, bins, x)`` rows.

    Bins split ``[min, max]`` of each (measure, group); bin ``b`` holds
    ``lo <= x < hi`` and the maximum falls in the last bin.  Empty bins
    appear with count 0; when min equals max there is a single bin.
    """
    v = values.where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = v.groupBy("measure", "group").agg(
        F.min("x").alias("_mn"), F.max("x").alias("_mx"), F.max("bins").alias("_bins")
    )
    n_bins = F.when(F.col("_mx") == F.col("_mn"), F.lit(1)).otherwise(F.col("_bins"))
    stats = stats.withColumns({"_n": n_bins, "_w": (F.col("_mx") - F.col("_mn")) / n_bins})

    def edge(b: Column) -> Column:
        return F.col("_mn") + b * F.col("_w")

    # Division can round to a neighbouring bin; the returned edges decide.
    near = F.floor((F.col("x") - F.col("_mn")) / F.col("_w"))
    near = near - (F.col("x") < edge(near)).cast("int") + (F.col("x") >= edge(near + F.lit(1))).cast("int")
    bin_of = F.least(near, F.col("_n") - F.lit(1))
    bin_of = F.when(F.col("_w") == F.lit(0.0), F.lit(0)).otherwise(bin_of).cast("bigint")
    # The per-(measure, group) statistics are a few rows; they are broadcast.
    counts = (
        v.join(F.broadcast(stats), ["measure", "group"])
        .select("measure", "group", bin_of.alias("bin"))
        .groupBy("measure", "group", "bin")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    edges = stats.select(
        "measure", "group", "_mn", "_w", F.explode(F.sequence(F.lit(0), F.col("_n") - F.lit(1))).alias("bin")
    ).select(
        "measure",
        "group",
        F.col("bin").cast("bigint").alias("bin"),
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + F.lit(1)).alias("hi"),
    )
    return (
        edges.join(counts, ["measure", "group", "bin"], "left")
        .select("measure", "group", "bin", "lo", "hi", F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("count"))
        .orderBy("measure", "group", "bin")
    )


MASTER_HISTOGRAM_MEASURES = ("expert_capacity", "worker_desire", "worker_job_security", "worker_enjoyment")
ROI_HISTOGRAM_MEASURES = ("market_scale", "task_exposure", "automation_potential", "roi_index")


def histogram_values(master: DataFrame, roi: DataFrame, friction: DataFrame) -> DataFrame:
    """The measures the dashboards chart, as ``(measure, group, bins, x)`` rows."""

    def long(df: DataFrame, measures: Sequence[str], bins: int, group: Column) -> DataFrame:
        return df.select(
            group.alias("group"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures])).alias(
                "_m"
            ),
        ).select("_m.measure", "group", F.lit(bins).alias("bins"), "_m.x")

    return (
        long(master, MASTER_HISTOGRAM_MEASURES, 20, F.lit("all"))
        .unionByName(long(roi.where(F.col("is_complete")), ROI_HISTOGRAM_MEASURES, 15, F.lit("all")))
        .unionByName(long(friction.where(F.col("risk_flag").isNotNull()), ["friction_score"], 20, F.col("risk_flag")))
    )


def output_invariants(roi: DataFrame) -> DataFrame:
    """Unique task ids, complete scores in [0, 1], no score on incomplete tasks (true on empty input)."""
    r = F.col("roi_index")
    return roi.agg(
        (F.count(F.lit(1)) == F.count_distinct("task_id")).alias("ids_unique"),
        (F.count_if(F.col("is_complete") & r.isNotNull() & ~r.between(0.0, 1.0)) == 0).alias("complete_in_range"),
        (F.count_if(~F.col("is_complete") & r.isNotNull()) == 0).alias("incomplete_unscored"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """A digest of each distinct row: all that a count needs to shuffle."""
    return df.select([c.alias(n) for n, c in row_digests(df.columns).items()]).distinct()


def stage_row_audit(
    raw: dict[str, DataFrame],
    clean_tasks: DataFrame,
    clean_expert: DataFrame,
    clean_worker: DataFrame,
    profiles: DataFrame,
    master: DataFrame,
    friction: DataFrame,
    roi: DataFrame,
) -> DataFrame:
    """Row counts through preparation and scoring as ``(metric, value)`` rows.

    ``clean_expert`` and ``clean_worker`` still hold repeated rows; distinct ones are counted by their digests.

    Each table contributes one aggregate row; the rows are combined by
    cross joins of one-row tables and stacked.
    """
    n = F.count(F.lit(1))
    parts = [raw[t].agg(n.alias(f"raw_rows_{t}")) for t in raw]
    parts += [
        distinct_rows(clean_expert).agg(n.alias("clean_rows_expert_ratings")),
        distinct_rows(clean_worker).agg(n.alias("clean_rows_worker_desires")),
        profiles.agg(n.alias("profiles_kept")),
        clean_tasks.agg(
            F.count_if("wage_missing").alias("tasks_missing_wage"),
            F.count_distinct("occupation").alias("occupations_before_cohort"),
            F.count_distinct("task_id").alias("tasks_before_cohort"),
        ),
        master.agg(
            F.count_distinct("occupation").alias("occupations_after_cohort"),
            F.count_distinct("task_id").alias("tasks_after_cohort"),
            F.count_if(~(F.col("has_expert_rating") & F.col("has_worker_rating"))).alias("unscoreable_tasks"),
        ),
        friction.agg(F.count_if(F.col("risk_flag") == "red").alias("red_tasks")),
        roi.agg(F.count_if("is_complete").alias("complete_tasks")),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)
    row = row.withColumns(
        {
            "duplicates_dropped_expert_ratings": F.col("raw_rows_expert_ratings") - F.col("clean_rows_expert_ratings"),
            "duplicates_dropped_worker_desires": F.col("raw_rows_worker_desires") - F.col("clean_rows_worker_desires"),
        }
    )
    metrics = [
        *[f"raw_rows_{t}" for t in raw],
        "clean_rows_expert_ratings",
        "clean_rows_worker_desires",
        "duplicates_dropped_expert_ratings",
        "duplicates_dropped_worker_desires",
        "profiles_kept",
        "tasks_missing_wage",
        "occupations_before_cohort",
        "tasks_before_cohort",
        "occupations_after_cohort",
        "tasks_after_cohort",
        "unscoreable_tasks",
        "red_tasks",
        "complete_tasks",
    ]
    return _stack(row, [(m, [m]) for m in metrics], ["metric", "value"]).select(
        "metric", F.col("value").cast("bigint").alias("value")
    )
