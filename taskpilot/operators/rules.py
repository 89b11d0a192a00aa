"""Recommendation rules: an AI-agent role and human skills per task.

Rules are plain column expressions over the task's reason shares, so they
compile into the surrounding projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S


def _active(share: str, threshold: float) -> Column:
    """1 when the share reaches the threshold, else 0 (NULL is inactive)."""
    return F.when(F.col(share) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def agent_role_column(rules=S.AGENT_ROLE_RULES, threshold: float = S.SHARE_ACTIVE_THRESHOLD) -> Column:
    """The rule with the most active automation reasons; earliest wins ties; none gives manual_review."""
    scored = []
    for i, (role, reasons) in enumerate(rules):
        hits = None
        for r in reasons:
            a = _active(f"share_auto_{r}", threshold)
            hits = a if hits is None else hits + a
        scored.append(F.struct(hits.alias("hits"), F.lit(-i).alias("order"), F.lit(role).alias("role")))
    best = F.array_max(F.array(*scored))
    return F.when(best.getField("hits") > 0, best.getField("role")).otherwise(F.lit(S.MANUAL_REVIEW))


def human_skills_column(
    rules=S.HUMAN_SKILL_RULES,
    threshold: float = S.SHARE_ACTIVE_THRESHOLD,
    agency_threshold: float = S.HUMAN_AGENCY_HIGH_THRESHOLD,
    agency_rating: str = "worker_human_agency",
    sep: str = ", ",
) -> Column:
    """Skills for active agency reasons of high-agency tasks, joined; ``-`` when none."""
    skills = F.array_compact(
        F.array(*[F.when(F.col(f"share_agency_{r}") >= F.lit(threshold), F.lit(skill)) for r, skill in rules])
    )
    high = F.coalesce(F.col(agency_rating) >= F.lit(agency_threshold), F.lit(False))
    joined = F.when(high & (F.size(skills) > 0), F.array_join(skills, sep))
    return F.coalesce(joined, F.lit(S.NO_SKILLS))


def agent_role(master: DataFrame) -> DataFrame:
    """``(task_id, agent_role)`` for every master task."""
    return master.select("task_id", agent_role_column().alias("agent_role"))


def human_skills(master: DataFrame) -> DataFrame:
    """``(task_id, human_skills)`` for every master task."""
    return master.select("task_id", human_skills_column().alias("human_skills"))


def with_recommendations(master: DataFrame) -> DataFrame:
    return master.withColumns({"agent_role": agent_role_column(), "human_skills": human_skills_column()})


def recommendations(master: DataFrame, keys: Sequence[str] = ("occupation", "task")) -> DataFrame:
    """Distinct ``keys`` x (agent_role, human_skills) combinations."""
    return with_recommendations(master).select(*keys, "agent_role", "human_skills").distinct()
