"""Model settings: cohort, weights, thresholds and rule tables.

Every default here is part of the scoring model; operators take them as
parameters so that a caller can run the same job with other settings.
"""

from __future__ import annotations

# The 18 information-technology occupation codes (O*NET-SOC) that form the
# task cohort, compared exactly as text after trimming.
IT_SOC_CODES = (
    "11-3021.00",
    "15-1211.00",
    "15-1212.00",
    "15-1221.00",
    "15-1231.00",
    "15-1232.00",
    "15-1241.00",
    "15-1242.00",
    "15-1243.00",
    "15-1243.01",
    "15-1244.00",
    "15-1251.00",
    "15-1253.00",
    "15-1254.00",
    "15-1299.01",
    "15-1299.02",
    "15-1299.08",
    "15-1299.09",
)

# The titles of these 18 occupations, for tables that have no occupation code.
IT_OCCUPATION_TITLES = (
    "Computer and Information Systems Managers",
    "Computer Systems Analysts",
    "Information Security Analysts",
    "Computer and Information Research Scientists",
    "Computer Network Support Specialists",
    "Computer User Support Specialists",
    "Computer Network Architects",
    "Database Administrators",
    "Database Architects",
    "Data Warehousing Specialists",
    "Network and Computer Systems Administrators",
    "Computer Programmers",
    "Software Quality Assurance Analysts and Testers",
    "Web Developers",
    "Web Administrators",
    "Geographic Information Systems Technologists and Technicians",
    "Computer Systems Engineers/Architects",
    "Information Technology Project Managers",
)

# Rating columns of the expert table, in export order.
EXPERT_RATINGS = ("capacity", "physical", "uncertainty", "expertise", "communication", "human_agency")

# Rating columns of the worker table, in export order.
WORKER_RATINGS = (
    "desire",
    "time",
    "core_skill",
    "job_security",
    "enjoyment",
    "physical",
    "communication",
    "uncertainty",
    "expertise",
    "human_agency",
)

# Reasons a worker may give for wanting a task automated.
AUTO_REASONS = ("free_time", "repetitive", "human_error", "stress", "difficulty", "scale")

# Reasons a worker may give for keeping human agency in a task.
AGENCY_REASONS = (
    "physical",
    "control",
    "domain_knowledge",
    "empathy",
    "quality_oversight",
    "dynamic",
    "ethical",
)

REASON_FLAGS = tuple(f"auto_{r}" for r in AUTO_REASONS) + tuple(f"agency_{r}" for r in AGENCY_REASONS)

# Free-text reason columns of the worker table.
OTHER_REASON_COLUMNS = ("other_auto_reason", "other_agency_reason")

# Usage-by-type answers of worker profiles; missing means "does not use".
LLM_USAGE_COLUMNS = ("llm_usage_writing", "llm_usage_coding", "llm_usage_research", "llm_usage_planning")
LLM_USAGE_FILL = "Not Applicable"

# ROI model -------------------------------------------------------------------

# Master columns the ROI score needs; a missing one is an error.
ROI_REQUIRED_COLUMNS = ("wage", "employment", "frequency", "importance", "expert_capacity", "worker_time")

# Task exposure weights: time share, frequency intensity, importance intensity.
EXPOSURE_WEIGHTS = (0.50, 0.25, 0.25)

# Quantiles of the ROI index that split the strategy zones.
ZONE_QUANTILES = (0.40, 0.75)

# Strategy zones from highest to lowest priority, then the label for tasks
# without a score.
STRATEGY_ZONES = ("automate_now", "consider", "monitor", "insufficient_data")
INSUFFICIENT = "insufficient_data"

# Evidence needed for a "high" confidence label.
HIGH_CONFIDENCE_MIN_EXPERTS = 3
HIGH_CONFIDENCE_MIN_WORKERS = 8

# Friction model --------------------------------------------------------------

# Component order used by every weight vector below.
FRICTION_COMPONENTS = ("gap_component", "security_component", "enjoyment_component", "agency_component")

# Label of each component when it is a task's largest contributor.
FRICTION_REASONS = ("capacity_desire_gap", "job_security", "enjoyment", "human_agency")

# Weights of the published friction score (gap, security, enjoyment, agency).
FRICTION_WEIGHTS = (0.25, 0.25, 0.25, 0.25)

# Agency reasons whose shares form the human-agency resistance component.
AGENCY_RESISTANCE_REASONS = ("control", "empathy", "ethical")

# Share of tasks flagged red: scores at or above this quantile.
RED_FLAG_QUANTILE = 0.75

# Worker dimensions the friction breakdown groups by.
FRICTION_GROUP_DIMENSIONS = ("experience", "ai_suffering_attitude", "ai_job_importance_attitude", "ai_tedious_work_attitude")

# Fixed weight schemes compared in the sensitivity analysis (gap, security,
# enjoyment, agency); a data-driven "pca" scheme is added beside them.
FRICTION_SCHEMES = (
    ("initial", (0.40, 0.20, 0.20, 0.20)),
    ("equal", (0.25, 0.25, 0.25, 0.25)),
)

# Size of the top lists compared between weight schemes.
SCHEME_TOP_K = 15

# ROI sensitivity scenarios: exposure weightings (time, frequency, importance).
EXPOSURE_SCENARIOS = (
    ("balanced", (0.40, 0.30, 0.30)),
    ("base", (0.50, 0.25, 0.25)),
    ("time", (0.60, 0.20, 0.20)),
    ("frequency", (0.40, 0.40, 0.20)),
    ("importance", (0.40, 0.20, 0.40)),
)

# Additive ROI models: weights of (market scale, task exposure, automation potential).
ADDITIVE_MODELS = (
    ("balanced", (0.35, 0.30, 0.35)),
    ("market", (0.50, 0.20, 0.30)),
    ("feasibility", (0.25, 0.25, 0.50)),
)

ROI_TOP_K = 10

# Recommendation rules ---------------------------------------------------------

# A reason is active for a task when at least this share of its workers gave it.
SHARE_ACTIVE_THRESHOLD = 0.4

# Agent roles in rule order with the automation reasons that support them.
AGENT_ROLE_RULES = (
    ("qa_agent", ("repetitive", "human_error")),
    ("workload_assistant", ("stress", "difficulty")),
    ("batch_agent", ("scale",)),
    ("scheduling_agent", ("free_time",)),
)
MANUAL_REVIEW = "manual_review"

# Human skills suggested for high-agency tasks, in output order, with the
# agency reason that triggers each.
HUMAN_SKILL_RULES = (
    ("empathy", "communication"),
    ("dynamic", "adaptability"),
    ("domain_knowledge", "domain_expertise"),
    ("control", "ai_supervision"),
    ("quality_oversight", "quality_review"),
    ("ethical", "ethical_judgement"),
)
HUMAN_AGENCY_HIGH_THRESHOLD = 3.2
NO_SKILLS = "-"

# Dashboard --------------------------------------------------------------------

# Friction median used for quadrants when no task has a friction score.
DEFAULT_FRICTION_MEDIAN = 50.0
