"""Compare the scores of an earlier release of the survey with those of the full one.

Both releases are scored in one plan: a rating row counts in every release that
holds it, and each release has ranks, minima, maxima and cut-offs of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import friction, master, roi, rollups

RELEASE = ["release"]
BEFORE, AFTER = "before", "after"


def in_releases(ratings: DataFrame, is_early: Column) -> DataFrame:
    """Each rating row once for every release that holds it; ``is_early`` rows belong to both."""
    both = F.array(F.lit(BEFORE), F.lit(AFTER))
    return ratings.withColumn("release", F.explode(F.when(is_early, both).otherwise(F.array(F.lit(AFTER)))))


def release_masters(tasks: DataFrame, expert: DataFrame, worker: DataFrame, is_early: Column) -> DataFrame:
    """The task master of both releases, told apart by ``release``; the tasks are the same in both."""
    both = tasks.withColumn("release", F.explode(F.array(F.lit(BEFORE), F.lit(AFTER))))
    return master.task_master(
        both,
        rollups.expert_rollup(in_releases(expert, is_early), RELEASE),
        rollups.worker_rollup(in_releases(worker, is_early), RELEASE),
        RELEASE,
    )


def score_changes(masters: DataFrame) -> DataFrame:
    """One row per task: its scores and labels before and after, and whether the labels differ.

    A friction score and flag are NULL in a release where the task lacks ratings; a flag that
    only one release has counts as changed.
    """
    priority = roi.label_roi_scores(roi.roi_scores(masters, RELEASE), RELEASE)
    resistance = friction.friction_scores(masters, groups=RELEASE).select(*RELEASE, "task_id", "friction_score", "risk_flag")
    scored = priority.join(resistance, [*RELEASE, "task_id"], "left")
    names = {"roi": "roi_index", "zone": "strategy_zone", "friction": "friction_score", "risk": "risk_flag"}
    wide = scored.groupBy("task_id").agg(
        *[
            F.max(F.when(F.col("release") == release, F.col(column))).alias(f"{name}_{release}")
            for name, column in names.items()
            for release in (BEFORE, AFTER)
        ]
    )
    changed = {f"{n}_changed": ~F.col(f"{n}_{BEFORE}").eqNullSafe(F.col(f"{n}_{AFTER}")) for n in ("zone", "risk")}
    return wide.withColumns(changed).select(
        "task_id",
        "roi_before",
        "roi_after",
        "zone_before",
        "zone_after",
        "zone_changed",
        "friction_before",
        "friction_after",
        "risk_before",
        "risk_after",
        "risk_changed",
    )
