"""Task-level rollups of expert ratings and worker answers.

Ratings are aggregated before they are joined to tasks, so experts and
workers of one task never multiply.  Each rollup is a single grouped
aggregate: partial aggregation before the shuffle keeps a task that holds
a large share of all answers from overloading one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S


def expert_rollup_columns() -> list[Column]:
    return [F.avg(r).alias(f"expert_{r}") for r in S.EXPERT_RATINGS] + [F.count(F.lit(1)).alias("n_experts")]


def worker_rollup_columns() -> list[Column]:
    return (
        [F.avg(r).alias(f"worker_{r}") for r in S.WORKER_RATINGS]
        + [F.avg(F.col(f).cast("double")).alias(f"share_{f}") for f in S.REASON_FLAGS]
        + [F.count(F.lit(1)).alias("n_workers")]
    )


def expert_rollup(expert_rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per task (and ``groups``): mean of each expert rating over non-NULL values and the row count."""
    return expert_rows.groupBy(*groups, "task_id").agg(*expert_rollup_columns())


def worker_rollup(worker_rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per task (and ``groups``): mean of each worker rating, true-share of each reason flag, row count.

    A share divides true flags by non-NULL flags; it is NULL when all are NULL.
    """
    return worker_rows.groupBy(*groups, "task_id").agg(*worker_rollup_columns())
