"""Declared schemas of the raw tables and of the stored stage tables.

Inputs are read with these schemas instead of inferring types, and stage
tables read back from text are cast to them by column name.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from . import settings as S


def _ddl(*cols: tuple[str, str]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in cols)


TASK_STATEMENTS = _ddl(
    ("task_id", "bigint"),
    ("soc_code", "string"),
    ("occupation", "string"),
    ("task", "string"),
    ("task_type", "string"),
    ("date", "string"),
    ("category", "double"),
    ("relevance", "double"),
    ("frequency", "double"),
    ("importance", "double"),
    ("wage", "double"),
    ("employment", "double"),
    ("skills", "string"),
    ("skill_ids", "string"),
)

EXPERT_RATINGS = _ddl(
    ("task_id", "bigint"),
    ("occupation", "string"),
    ("user_id", "string"),
    ("date", "string"),
    *[(r, "double") for r in S.EXPERT_RATINGS],
    ("received_at", "timestamp"),
)

WORKER_DESIRES = _ddl(
    ("task_id", "bigint"),
    ("occupation", "string"),
    ("user_id", "string"),
    ("date", "string"),
    *[(r, "double") for r in S.WORKER_RATINGS],
    *[(f, "boolean") for f in S.REASON_FLAGS],
    ("other_auto_reason", "string"),
    ("other_agency_reason", "string"),
    ("self_expertise", "string"),
    ("response_id", "string"),
    ("received_at", "timestamp"),
)

PROFILE_ANSWERS = (
    "gender",
    "race",
    "income",
    "education",
    "experience",
    "political_affiliation",
    "llm_familiarity",
    "llm_use_in_work",
    "recruitment_source",
    "ai_tedious_work_attitude",
    "ai_job_importance_attitude",
    "ai_daily_interest_attitude",
    "ai_suffering_attitude",
)

WORKER_METADATA = _ddl(
    ("user_id", "string"),
    ("occupation", "string"),
    ("zip_code", "string"),
    *[(c, "string") for c in PROFILE_ANSWERS],
    *[(c, "string") for c in S.LLM_USAGE_COLUMNS],
    ("age", "string"),
    ("submitted_at", "timestamp"),
)

RAW_TABLES = {
    "task_statements": TASK_STATEMENTS,
    "expert_ratings": EXPERT_RATINGS,
    "worker_desires": WORKER_DESIRES,
    "worker_metadata": WORKER_METADATA,
}

# Stage schema of the task master (one row per cohort task).
TASK_MASTER_COLUMNS = (
    ("task_id", "bigint"),
    ("soc_code", "string"),
    ("occupation", "string"),
    ("task", "string"),
    ("task_type", "string"),
    ("date", "date"),
    ("category", "double"),
    ("relevance", "double"),
    ("frequency", "double"),
    ("importance", "double"),
    ("wage", "double"),
    ("employment", "double"),
    ("skills", "string"),
    ("skill_ids", "string"),
    ("wage_missing", "boolean"),
    ("employment_missing", "boolean"),
    *[(f"expert_{r}", "double") for r in S.EXPERT_RATINGS],
    ("n_experts", "bigint"),
    *[(f"worker_{r}", "double") for r in S.WORKER_RATINGS],
    *[(f"share_{f}", "double") for f in S.REASON_FLAGS],
    ("n_workers", "bigint"),
    ("has_expert_rating", "boolean"),
    ("has_worker_rating", "boolean"),
)
TASK_MASTER = _ddl(*TASK_MASTER_COLUMNS)


def struct(ddl: str) -> StructType:
    """The ``StructType`` of a DDL column list."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
