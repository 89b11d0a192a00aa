"""Incremental upkeep of the rating rollups and the task master.

Rating rows arrive as a stream (files landing in a folder).  Each stream

1. cleans the rows with the batch cleaners,
2. keeps rows of cohort occupations (a stream-static semi-join),
3. drops repeated rows with Spark's stateful ``dropDuplicates``.  There is
   no watermark, because a copy may arrive months after the original; the
   state is a 128-bit digest of each row, kept in the checkpoint, and
4. in ``foreachBatch``, appends the batch's per-task partial sums and
   counts to a stored log (see ``sources.batch_log``).

Means are derived from the stored sums, so late rows are simply added.
A batch that re-runs after a failure finds what it has stored and does
not add it again.  The task master is kept the same way: a batch appends
new rows for the tasks it touched, and the newest row of a task counts.
Stored rows are dealt to buckets by task, and a batch reads only the buckets
of its tasks.  A batch with ratings of much of the cohort stores the master
whole, so that later readers do not go through its earlier rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .. import settings as S
from ..operators import cleaning, cohort, master
from ..session import materialize
from ..sources.batch_log import BATCH, BatchLog


# Folders that the stored rows of tasks are dealt to; fixed for the life of a stored state.
TASK_BUCKETS = 16
# A batch that touches at least this share of the cohort's tasks stores the master whole.
WHOLE_SHARE = 0.25


# partial sums ----------------------------------------------------------------------


def _sum_columns(ratings, flags) -> list[tuple[str, Column]]:
    """(name, aggregate) pairs of the additive partial state of a rollup."""
    out = []
    for r in ratings:
        out += [(f"s_{r}", F.sum(F.col(r))), (f"c_{r}", F.count(F.col(r)))]
    for f in flags:
        out += [(f"t_{f}", F.count_if(F.col(f))), (f"c_{f}", F.count(F.col(f)))]
    out.append(("n", F.count(F.lit(1))))
    return out


def partial_sums(rows: DataFrame, ratings, flags=()) -> DataFrame:
    """Per task: sums and non-NULL counts of each rating, true and non-NULL counts of each flag, rows."""
    return rows.groupBy("task_id").agg(*[agg.alias(name) for name, agg in _sum_columns(ratings, flags)])


def fold_sums(partials: DataFrame) -> DataFrame:
    """One row per task: the partial sums of all batches, added up."""
    names = [c for c in partials.columns if c not in ("task_id", BATCH)]
    return partials.groupBy("task_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per task: that of the latest batch."""
    names = [c for c in rows.columns if c != BATCH]
    return rows.groupBy("task_id").agg(F.max_by(F.struct(*names), BATCH).alias("_row")).select("_row.*")


def rollup_from_sums(state: DataFrame, ratings, flags, prefix: str, count_name: str) -> DataFrame:
    """Means, shares and the row count from stored partial sums."""
    cols = [F.col("task_id")]
    cols += [
        F.when(F.col(f"c_{r}") > 0, F.col(f"s_{r}") / F.col(f"c_{r}")).alias(f"{prefix}_{r}") for r in ratings
    ]
    cols += [
        F.when(F.col(f"c_{f}") > 0, F.col(f"t_{f}").cast("double") / F.col(f"c_{f}")).alias(f"share_{f}") for f in flags
    ]
    cols.append(F.col("n").cast("bigint").alias(count_name))
    return state.select(cols)


def expert_rollup_from_sums(state: DataFrame) -> DataFrame:
    return rollup_from_sums(state, S.EXPERT_RATINGS, (), "expert", "n_experts")


def worker_rollup_from_sums(state: DataFrame) -> DataFrame:
    return rollup_from_sums(state, S.WORKER_RATINGS, S.REASON_FLAGS, "worker", "n_workers")


def sums_schema(ratings, flags=()) -> str:
    """The columns of ``partial_sums``."""
    names = ["task_id long", *[f"s_{r} double, c_{r} long" for r in ratings], *[f"t_{f} long, c_{f} long" for f in flags]]
    return ", ".join([*names, "n long"])


def expert_log(spark: SparkSession, root: str) -> BatchLog:
    schema = sums_schema(S.EXPERT_RATINGS)
    return BatchLog(spark, f"{root.rstrip('/')}/expert_sums", fold_sums, buckets=TASK_BUCKETS, schema=schema)


def worker_log(spark: SparkSession, root: str) -> BatchLog:
    schema = sums_schema(S.WORKER_RATINGS, S.REASON_FLAGS)
    return BatchLog(spark, f"{root.rstrip('/')}/worker_sums", fold_sums, buckets=TASK_BUCKETS, schema=schema)


def master_log(spark: SparkSession, root: str) -> BatchLog:
    path = f"{root.rstrip('/')}/task_master"
    return BatchLog(spark, path, newest_rows, buckets=TASK_BUCKETS, schema=schemas.TASK_MASTER)


# streams ---------------------------------------------------------------------------


def read_rating_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A folder of raw rating Parquet files as a stream with the declared raw schema."""
    return (
        spark.readStream.schema(schemas.struct(schemas.RAW_TABLES[table]))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def drop_repeats(rows: DataFrame) -> DataFrame:
    """Rows equal in every column are kept once, across all batches."""
    digests = cleaning.row_digests(rows.columns)
    return rows.withColumns(digests).dropDuplicates(list(digests)).drop(*digests)


def clean_worker_stream(answers: DataFrame, titles: DataFrame) -> DataFrame:
    """Cleaned cohort worker answers, repeated rows kept once across all batches."""
    clean = cleaning.clean_worker_responses(answers, dedup=False)
    return drop_repeats(cohort.in_cohort(clean, titles))


def clean_expert_stream(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Cleaned cohort expert ratings, repeated rows kept once across all batches."""
    clean = cleaning.clean_expert_ratings(ratings, dedup=False)
    return drop_repeats(cohort.in_cohort(clean, titles))


@dataclass(frozen=True)
class StreamPaths:
    state_root: str
    checkpoint: str


def run_worker_rollup_stream(
    spark: SparkSession, answers: DataFrame, clean_tasks: DataFrame, paths: StreamPaths, available_now: bool = True
):
    """Start the worker rollup stream; returns the ``StreamingQuery``.

    ``answers`` is a raw worker answer stream; ``clean_tasks`` the static
    cleaned task table that defines the cohort.
    """
    # Stored, so that its size is known: a stream's join that is planned by the size of the tasks sorts all answers by title.
    titles = materialize(cohort.cohort_titles(cohort.cohort_tasks(clean_tasks)), "stream-titles")
    rows = clean_worker_stream(answers, titles)

    def merge(batch: DataFrame, batch_id: int) -> None:
        sums = partial_sums(batch, S.WORKER_RATINGS, S.REASON_FLAGS)
        worker_log(batch.sparkSession, paths.state_root).append(batch_id, sums)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_worker_rollup(spark: SparkSession, state_root: str) -> DataFrame:
    """The current worker rollup from the stored partial sums."""
    return worker_rollup_from_sums(worker_log(spark, state_root).read())


def run_master_refresh_stream(
    spark: SparkSession,
    expert: DataFrame,
    answers: DataFrame,
    clean_tasks: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    then: Callable[[SparkSession, int, DataFrame], None] | None = None,
):
    """Start one stream that keeps the stored task master current; returns the ``StreamingQuery``.

    Expert and worker rows share one query (tagged by kind), so a single
    writer keeps the master.  Each micro-batch appends its partial sums per
    kind, then new master rows of exactly the tasks it touched.  ``then``, if given,
    is called with the session, the batch's number and the touched task ids.
    """
    cohort_tasks = materialize(cohort.cohort_tasks(clean_tasks), "stream-tasks")
    titles = materialize(cohort.cohort_titles(cohort_tasks), "stream-titles")
    cohort_tasks = materialize(cohort_tasks.dropDuplicates(["task_id"]), "stream-tasks")
    many = cohort_tasks.count() * WHOLE_SHARE
    e = clean_expert_stream(expert, titles).select(
        F.lit("expert").alias("kind"), "task_id", F.struct(*S.EXPERT_RATINGS).alias("e"), F.lit(None).alias("w")
    )
    w = clean_worker_stream(answers, titles).select(
        F.lit("worker").alias("kind"),
        "task_id",
        F.lit(None).alias("e"),
        F.struct(*S.WORKER_RATINGS, *S.REASON_FLAGS).alias("w"),
    )
    e = e.withColumn("w", F.lit(None).cast(w.schema["w"].dataType))
    w = w.withColumn("e", F.lit(None).cast(e.schema["e"].dataType))
    rows = e.unionByName(w)

    def merge(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        batch = batch.persist()
        try:
            ex = batch.where(F.col("kind") == "expert").select("task_id", "e.*")
            wk = batch.where(F.col("kind") == "worker").select("task_id", "w.*")
            e_log, w_log = expert_log(sp, paths.state_root), worker_log(sp, paths.state_root)
            e_log.append(batch_id, partial_sums(ex, S.EXPERT_RATINGS))
            w_log.append(batch_id, partial_sums(wk, S.WORKER_RATINGS, S.REASON_FLAGS))
            touched = batch.select("task_id").distinct()
            log = master_log(sp, paths.state_root)
            whole = log.is_empty() or touched.count() >= many
            refresh_master(log, batch_id, cohort_tasks, e_log, w_log, None if whole else touched)
            if then:
                then(sp, batch_id, touched)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_master(
    log: BatchLog, batch_id: int, cohort_tasks: DataFrame, expert: BatchLog, worker: BatchLog, touched: DataFrame | None
) -> None:
    """Store the master rows of ``touched`` tasks, computed from all their sums so far.

    Without ``touched``, as for the first batch, the whole master is stored: a row for every
    cohort task (tasks without ratings get NULL rollups).
    """
    if log.has_batch(batch_id):
        return
    buckets = None if touched is None else log.touched(touched)
    tasks, expert_sums, worker_sums = cohort_tasks, expert.rows(buckets), worker.rows(buckets)
    if touched is not None:
        tasks, expert_sums, worker_sums = (t.join(touched, "task_id", "left_semi") for t in (tasks, expert_sums, worker_sums))
    rollups = expert_rollup_from_sums(fold_sums(expert_sums)), worker_rollup_from_sums(fold_sums(worker_sums))
    log.append(batch_id, master.task_master(tasks, *rollups), whole=touched is None)


def stored_master(spark: SparkSession, state_root: str, only: Collection[int] | None = None) -> DataFrame:
    """The current stored task master; of the buckets ``only``, if given."""
    return master_log(spark, state_root).read(only)
