"""Keep friction scores, reasons and red flags current while ratings arrive.

A task's score depends on all tasks: on the smallest and largest value behind each
component, and its flag on a quantile of all scores.  So each micro-batch, after it has
renewed the stored task master (see ``streaming.rollups``),

1. takes the bounds of the buckets it touched anew, and the bounds of all tasks from
   the stored ones of every bucket;
2. scores the tasks it touched, or all tasks if a bound has moved or the batch
   renewed the whole master;
3. counts the scores of the buckets with new ones, and finds the cut-off from the
   counts of all.

Flags are given when the table is read, by the stored cut-off, so that a cut-off that
moves rewrites no row.  All stored values are taken anew from current rows and replace the
earlier ones, never added up, so a batch that re-runs after a failure gives the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from .. import settings as S
from ..operators import friction
from ..sources.batch_log import BATCH, BatchLog
from .rollups import TASK_BUCKETS, StreamPaths, master_log, newest_rows, run_master_refresh_stream

SCORE_COLUMNS = tuple(c for c in friction.FRICTION_TABLE_COLUMNS if c != "risk_flag")
_TYPES = {**dict(schemas.TASK_MASTER_COLUMNS), "gap_raw": "double", "agency_raw": "double", "friction_score": "double"}
SCORE_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in SCORE_COLUMNS)


def newest_by(key: str):
    """Keep the row of the latest batch for each ``key``."""

    def fold(rows: DataFrame) -> DataFrame:
        names = [c for c in rows.columns if c != BATCH]
        return rows.groupBy(key).agg(F.max_by(F.struct(*names), BATCH).alias("_row")).select("_row.*")

    return fold


def score_log(spark: SparkSession, root: str) -> BatchLog:
    """The newest score of each task."""
    return BatchLog(spark, f"{root.rstrip('/')}/friction_scores", newest_rows, buckets=TASK_BUCKETS, schema=SCORE_SCHEMA)


def bounds_log(spark: SparkSession, root: str) -> BatchLog:
    """The bounds of each bucket of tasks."""
    return BatchLog(spark, f"{root.rstrip('/')}/friction_bounds", newest_by("bucket"))


def counts_log(spark: SparkSession, root: str) -> BatchLog:
    """How often each score occurs in each bucket; scores have two decimals, so these are at most 10,001."""
    return BatchLog(spark, f"{root.rstrip('/')}/friction_counts", newest_by("bucket"))


def limits_log(spark: SparkSession, root: str) -> BatchLog:
    """The bounds that the stored scores were scaled by, and the cut-off of the red flag: one row."""
    return BatchLog(spark, f"{root.rstrip('/')}/friction_limits", newest_by("one"))


def quantile_of_counts(counts: DataFrame, value: str, q: float, name: str) -> DataFrame:
    """One row with the exact interpolated quantile of values that occur ``n`` times each.

    The distinct values go through one task; use it where these are few.
    """
    order = Window.orderBy(value)
    h = F.lit(q) * (F.sum("n").over(Window.partitionBy()) - 1)
    placed = counts.select(value, h.alias("h"), F.sum("n").over(order).alias("end"), "n")
    start = F.col("end") - F.col("n")

    def at(place: Column) -> Column:
        return F.max(F.when((start <= place) & (place < F.col("end")), F.col(value)))

    low, high = at(F.floor("h")), at(F.ceil("h"))
    return placed.agg((low + (high - low) * F.max(F.col("h") - F.floor("h"))).alias(name))


def refresh_friction(spark: SparkSession, root: str, batch_id: int, touched: DataFrame) -> None:
    """Renew the stored scores and limits after a batch with ratings of the ``touched`` tasks."""
    tasks, scores, limits = master_log(spark, root), score_log(spark, root), limits_log(spark, root)
    if limits.has_batch(batch_id):
        return
    buckets = tasks.touched(touched)
    current = friction.raw_components(friction.scoreable_filter(tasks.read(buckets)))
    bounds = bounds_log(spark, root)
    bounds.append(batch_id, friction.component_bounds(current.withColumn("bucket", tasks.bucket()), ["bucket"]))
    smallest = [F.min(c).alias(c) for c in friction.BOUNDS if c.startswith("_lo")]
    largest = [F.max(c).alias(c) for c in friction.BOUNDS if c.startswith("_hi")]
    now = bounds.read().agg(*smallest, *largest).select(*friction.BOUNDS).first()
    before = None if limits.is_empty() else limits.read().select(*friction.BOUNDS).first()
    everything = now != before or tasks.is_whole()
    if not everything:
        changed = current.join(touched, "task_id", "left_semi")
    else:
        buckets = range(TASK_BUCKETS)
        changed = friction.raw_components(friction.scoreable_filter(tasks.read()))
    in_force = spark.createDataFrame([tuple(now)], ", ".join(f"{c} double" for c in friction.BOUNDS))
    components = friction.scale_components(changed.crossJoin(F.broadcast(in_force)))
    scores.append(batch_id, friction.weigh_components(components).select(*SCORE_COLUMNS), whole=everything)

    found = scores.read(buckets).groupBy(scores.bucket().alias("bucket"), "friction_score").agg(F.count(F.lit(1)).alias("n"))
    counts = counts_log(spark, root)
    counts.append(batch_id, found.groupBy("bucket").agg(F.collect_list(F.struct("friction_score", "n")).alias("scores")))
    every = counts.read().select(F.inline("scores")).groupBy("friction_score").agg(F.sum("n").alias("n"))
    cut_off = quantile_of_counts(every, "friction_score", S.RED_FLAG_QUANTILE, "_red_q")
    limits.append(batch_id, in_force.crossJoin(cut_off).withColumn("one", F.lit(1)))


def run_friction_refresh_stream(
    spark: SparkSession,
    expert: DataFrame,
    answers: DataFrame,
    clean_tasks: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
):
    """Start one stream that keeps the task master and the friction scores current; returns the ``StreamingQuery``."""

    def then(session: SparkSession, batch_id: int, touched: DataFrame) -> None:
        refresh_friction(session, paths.state_root, batch_id, touched)

    return run_master_refresh_stream(spark, expert, answers, clean_tasks, paths, available_now, then)


def stored_friction(spark: SparkSession, state_root: str) -> DataFrame:
    """The current friction table: one row for each task that both experts and workers have rated."""
    cut_off = limits_log(spark, state_root).read().select("_red_q")
    flagged = friction.flag_scores(score_log(spark, state_root).read().crossJoin(F.broadcast(cut_off)))
    return flagged.select(*friction.FRICTION_TABLE_COLUMNS)
