"""The task master and the answer-level table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas


def task_master(
    cohort: DataFrame, expert_roll: DataFrame, worker_roll: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Cohort tasks with their expert and worker rollups and has-rating flags.

    Counts stay NULL (not 0) for tasks without ratings; the flags are false
    then.  Both joins are on the task key only; expert and worker user ids
    are never matched.  With ``groups``, all three tables hold several masters,
    told apart by these columns.
    """
    keys = [*groups, "task_id"]
    joined = cohort.join(expert_roll, keys, "left").join(worker_roll, keys, "left")
    return joined.withColumns(
        {
            "has_expert_rating": F.coalesce(F.col("n_experts") > 0, F.lit(False)),
            "has_worker_rating": F.coalesce(F.col("n_workers") > 0, F.lit(False)),
        }
    ).select(*groups, *schemas.column_names(schemas.TASK_MASTER))


def worker_level(worker_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each worker answer with the answering worker's profile (NULLs when none).

    The answer keeps its own occupation; the profile's is dropped.  Adaptive
    execution splits a skewed user id on the answer side of this join.
    """
    prof = profiles.drop("occupation")
    prof_cols = [n for n in prof.columns if n != "user_id"]
    return worker_rows.join(prof, "user_id", "left").select(*worker_rows.columns, *prof_cols)
