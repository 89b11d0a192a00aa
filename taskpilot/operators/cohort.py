"""The task cohort and the title consistency check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.text import strip_ws


def cohort_tasks(
    clean_tasks: DataFrame, codes: Sequence[str] = S.IT_SOC_CODES, titles: Sequence[str] = S.IT_OCCUPATION_TITLES
) -> DataFrame:
    """Cleaned tasks whose (trimmed) occupation code is one of ``codes``, compared exactly.

    Codes are more reliable than titles; a table without ``soc_code`` is filtered by ``titles``.
    """
    if "soc_code" not in clean_tasks.columns:
        return clean_tasks.where(F.col("occupation").isin(list(titles)))
    return clean_tasks.where(F.col("soc_code").isin(list(codes)))


def tasks_by_title(tasks: DataFrame, titles: DataFrame) -> DataFrame:
    """Tasks whose occupation title is in the one column of ``titles``.

    For task tables without occupation codes.  Titles are compared exactly after trimming.
    """
    listed = titles.toDF("_title").select(strip_ws(F.col("_title")).alias("_title"))
    return tasks.join(listed, strip_ws(tasks["occupation"]) == listed["_title"], "left_semi")


def cohort_titles(cohort: DataFrame) -> DataFrame:
    """Distinct occupation titles of the cohort tasks."""
    return cohort.select("occupation").where(F.col("occupation").isNotNull()).distinct()


def in_cohort(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rating rows whose cleaned occupation title is a cohort title (a semi-join).

    The title set is small next to the rating rows; adaptive execution
    broadcasts it when its measured size is under the broadcast threshold
    and falls back to a shuffled join otherwise.
    """
    return ratings.join(titles, "occupation", "left_semi").select(*ratings.columns)


def title_pairs(df: DataFrame) -> DataFrame:
    """Distinct (task_id, trimmed occupation) pairs of a raw or cleaned table."""
    return df.select("task_id", strip_ws(F.col("occupation")).alias("occupation")).distinct()


def label_consistency(tasks: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Task ids whose occupation title in a rating table disagrees with the task's title.

    ``others`` maps a source name to a rating table.  Pairs are compared after
    trimming, case-sensitively; a NULL title on either side is a mismatch.
    Task ids unknown to ``tasks`` are not reported.

    Both sides of the join grow with the survey, so they are merged by task: a broadcast would hold
    the titles of every task on the driver.
    """
    task_pairs = title_pairs(tasks).withColumnRenamed("occupation", "task_occupation")
    out = None
    for source, other in others.items():
        pairs = title_pairs(other).withColumnRenamed("occupation", "other_occupation")
        mism = (
            task_pairs.join(pairs.hint("merge"), "task_id")
            .where(F.coalesce(F.col("task_occupation") != F.col("other_occupation"), F.lit(True)))
            .select(F.lit(source).alias("source"), "task_id", "task_occupation", "other_occupation")
        )
        out = mism if out is None else out.unionByName(mism)
    return out
