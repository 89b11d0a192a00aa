"""Scores by sector, and what they say about skills.

A sector is scored like a cohort of its own: occupation ranks, minima, maxima
and cut-offs come from its tasks alone.  All sectors are scored in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from . import friction, roi

SECTOR = ["sector"]


def with_sector(master: DataFrame) -> DataFrame:
    """Add ``sector``: the first two characters of the occupation code, its major group."""
    return master.withColumn("sector", F.substring("soc_code", 1, 2))


def sector_scores(master: DataFrame) -> DataFrame:
    """Every task's automation priority and worker resistance on the scale of its sector.

    ``master`` holds the tasks of all sectors.  Tasks without enough ratings are
    kept, with NULL scores, as in the ROI and friction tables.
    """
    tasks = with_sector(master)
    priority = roi.label_roi_scores(roi.roi_scores(tasks, SECTOR), SECTOR)
    resistance = friction.friction_scores(tasks, groups=SECTOR).select("task_id", "friction_score", "risk_flag", "main_reason")
    return priority.join(resistance, "task_id", "left").select(
        "task_id",
        "sector",
        "occupation",
        "roi_index",
        "strategy_zone",
        "data_confidence",
        "friction_score",
        "risk_flag",
        "main_reason",
    )


def skill_exposure(master: DataFrame, roi_table: DataFrame, friction_table: DataFrame) -> DataFrame:
    """For each skill, how far the tasks that need it are due for automation and how much their workers resist.

    A task counts fully for each of its skills.  The scores are joined to tasks before these
    are dealt to skills, and a skill's tasks are added up before the shuffle, so a skill that
    most tasks name is no larger than any other.
    """
    scored = (
        master.select("task_id", "occupation", "skills")
        .join(roi_table.select("task_id", "roi_index", "strategy_zone"), "task_id", "left")
        .join(friction_table.select("task_id", "friction_score", "risk_flag"), "task_id", "left")
    )
    scores = ("roi_index", "strategy_zone", "friction_score", "risk_flag")
    parts = F.transform(F.split("skills", "; "), strip_ws)
    named = F.array_distinct(F.filter(parts, lambda s: s != F.lit("")))
    return (
        scored.select("occupation", *scores, F.explode(named).alias("skill"))
        .groupBy("skill")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.count_distinct("occupation").alias("n_occupations"),
            F.avg("roi_index").alias("mean_roi"),
            F.count_if(F.col("strategy_zone") == "automate_now").alias("n_automate_now"),
            F.avg("friction_score").alias("mean_friction"),
            F.count_if(F.col("risk_flag") == "red").alias("n_red"),
        )
    )
