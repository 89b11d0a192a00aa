"""The same results stated in plain SQL, for checking the Spark operators.

Each ``*_SQL`` constant is a DuckDB query over the four raw tables
registered as views named ``task_statements``, ``expert_ratings``,
``worker_desires`` and ``worker_metadata``.  The statements compute the
same rows as the Spark operators of the same name with a single-node
engine and straightforward window functions; tests compare both.  They
are not used by the jobs.
"""

from __future__ import annotations

from .. import schemas
from .. import settings as S
from ..functions.text import UNICODE_WHITESPACE

WS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def _d(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def _trim(x: str) -> str:
    return f"trim({x}, {WS})"


def _nan(x: str) -> str:
    return f"CASE WHEN NOT isnan({x}) THEN {x} END"


def _unquote(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '''.*''|\".*\"') THEN substr({t}, 2, length({t}) - 2) ELSE {t} END"


def _list_text(x: str) -> str:
    s = _trim(x)
    tokens = f"regexp_extract_all(substr({s}, 2, length({s}) - 2), '''[^'']*''|\"[^\"]*\"|[^,\\s]+')"
    return (
        f"CASE WHEN {x} IS NULL THEN '' "
        f"WHEN regexp_full_match({s}, '\\[.*\\]|\\(.*\\)') THEN array_to_string(list_transform({tokens}, lambda t: {_unquote("t")}), '; ') "
        f"WHEN regexp_full_match({s}, '''[^'']*''|\"[^\"]*\"') THEN substr({s}, 2, length({s}) - 2) "
        f"ELSE {s} END"
    )


def _sentinel(x: str) -> str:
    s = _trim(x)
    return f"CASE WHEN {s} <> '' AND upper({s}) <> 'FALSE' THEN {s} END"


def _postal(x: str) -> str:
    s = _trim(x)
    digits = f"ltrim(regexp_extract({s}, '^\\+?([0-9]*)', 1), '0')"
    d = f"(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END)"
    return (
        f"CASE WHEN {s} IS NULL THEN NULL WHEN contains({s}, '-') THEN {s} "
        f"WHEN regexp_full_match({s}, '\\+?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN (CASE WHEN length({d}) >= 5 THEN {d} ELSE lpad({d}, 5, '0') END) ELSE {s} END"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_CODES = ", ".join(f"'{c}'" for c in S.IT_SOC_CODES)
_MONTH = "CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date, '%m/%Y') AS DATE) END"
_DAY = "CASE WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(date, '%Y/%m/%d') AS DATE) END"

CLEAN_TASKS_CTE = f"""clean_tasks AS (
  SELECT CAST(task_id AS BIGINT) AS task_id, {_trim('soc_code')} AS soc_code, {_trim('occupation')} AS occupation,
         {_trim('task')} AS task, {_trim('task_type')} AS task_type, {_MONTH} AS date,
         {', '.join(f'{_nan(c)} AS {c}' for c in ('category', 'relevance', 'frequency', 'importance', 'wage', 'employment'))},
         {_list_text('skills')} AS skills, {_list_text('skill_ids')} AS skill_ids,
         (wage IS NULL OR isnan(wage)) AS wage_missing, (employment IS NULL OR isnan(employment)) AS employment_missing
  FROM task_statements)"""

CLEAN_EXPERT_CTE = f"""clean_expert AS (
  SELECT DISTINCT CAST(task_id AS BIGINT) AS task_id, {_trim('occupation')} AS occupation, {_trim('user_id')} AS user_id,
         {_DAY} AS date, {', '.join(f'{_nan(c)} AS {c}' for c in S.EXPERT_RATINGS)}, received_at
  FROM expert_ratings)"""

CLEAN_WORKER_CTE = f"""clean_worker AS (
  SELECT DISTINCT CAST(task_id AS BIGINT) AS task_id, {_trim('occupation')} AS occupation, {_trim('user_id')} AS user_id,
         {_DAY} AS date, {', '.join(f'{_nan(c)} AS {c}' for c in S.WORKER_RATINGS)},
         {', '.join(S.REASON_FLAGS)},
         {', '.join(f'{_sentinel(c)} AS {c}' for c in S.OTHER_REASON_COLUMNS)},
         {_trim('self_expertise')} AS self_expertise, response_id, received_at
  FROM worker_desires)"""

_PROFILE_REST = (
    "gender, race, income, education, experience, political_affiliation, llm_familiarity, llm_use_in_work, "
    "recruitment_source, ai_tedious_work_attitude, ai_job_importance_attitude, ai_daily_interest_attitude, "
    "ai_suffering_attitude, llm_usage_writing, llm_usage_coding, llm_usage_research, llm_usage_planning, age"
)
_PROFILE_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ["submitted_at", "occupation", "zip_code", *_PROFILE_REST.split(", ")])

CLEAN_PROFILES_CTE = f"""profile_rows AS (
  SELECT {_trim('user_id')} AS user_id, {_trim('occupation')} AS occupation, {_postal('zip_code')} AS zip_code,
         gender, race, income, education, experience, political_affiliation, llm_familiarity, llm_use_in_work,
         recruitment_source, ai_tedious_work_attitude, ai_job_importance_attitude, ai_daily_interest_attitude,
         ai_suffering_attitude, {', '.join(f"coalesce({c}, '{S.LLM_USAGE_FILL}') AS {c}" for c in S.LLM_USAGE_COLUMNS)},
         age, submitted_at
  FROM worker_metadata),
clean_profiles AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_PROFILE_ORDER}) AS _rn FROM profile_rows)
  WHERE _rn = 1)"""

COHORT_CTE = f"""cohort_tasks AS (SELECT * FROM clean_tasks WHERE soc_code IN ({_CODES})),
cohort_titles AS (SELECT DISTINCT occupation FROM cohort_tasks WHERE occupation IS NOT NULL),
cohort_expert AS (SELECT * FROM clean_expert WHERE occupation IN (SELECT occupation FROM cohort_titles)),
cohort_worker AS (SELECT * FROM clean_worker WHERE occupation IN (SELECT occupation FROM cohort_titles))"""

ROLLUP_CTE = f"""expert_roll AS (
  SELECT task_id, {', '.join(f'avg({r}) AS expert_{r}' for r in S.EXPERT_RATINGS)}, CAST(count(*) AS BIGINT) AS n_experts
  FROM cohort_expert GROUP BY task_id),
worker_roll AS (
  SELECT task_id, {', '.join(f'avg({r}) AS worker_{r}' for r in S.WORKER_RATINGS)},
         {', '.join(f'avg(CAST({f} AS DOUBLE)) AS share_{f}' for f in S.REASON_FLAGS)}, CAST(count(*) AS BIGINT) AS n_workers
  FROM cohort_worker GROUP BY task_id)"""

MASTER_CTE = """task_master AS (
  SELECT t.*, e.* EXCLUDE (task_id), w.* EXCLUDE (task_id),
         coalesce(e.n_experts > 0, false) AS has_expert_rating, coalesce(w.n_workers > 0, false) AS has_worker_rating
  FROM cohort_tasks t LEFT JOIN expert_roll e USING (task_id) LEFT JOIN worker_roll w USING (task_id))"""

PREP_CTES = (CLEAN_TASKS_CTE, CLEAN_EXPERT_CTE, CLEAN_WORKER_CTE, COHORT_CTE, ROLLUP_CTE, MASTER_CTE)


def _clip(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({x}) IS NOT NULL THEN least(greatest({x}, {_d(lo)}), {_d(hi)}) END"


ROI_CTE = f"""flagged AS (
  SELECT *, coalesce(wage > 0 AND employment > 0 AND frequency BETWEEN 1 AND 7 AND importance BETWEEN 1 AND 5
                     AND expert_capacity BETWEEN 1 AND 5 AND worker_time BETWEEN 1 AND 5, false) AS is_complete
  FROM task_master),
occ AS (
  SELECT occupation, arg_min(ln(1 + wage * employment), task_id) AS v
  FROM flagged WHERE is_complete AND occupation IS NOT NULL GROUP BY occupation),
occ_rank AS (
  SELECT occupation, (rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0) / count(*) OVER () AS ms
  FROM occ),
scaled AS (
  SELECT f.*, CASE WHEN is_complete THEN o.ms END AS market_scale,
         CASE WHEN is_complete THEN {_clip('(frequency - 1) / 6', 0, 1)} END AS frequency_intensity,
         CASE WHEN is_complete THEN {_clip('(importance - 1) / 4', 0, 1)} END AS importance_intensity,
         CASE WHEN is_complete THEN {_clip(f'{_d(0.10)} + {_d(0.90)} * ((worker_time - 1) / 4)', 0.10, 1)} END AS time_share,
         CASE WHEN is_complete THEN {_clip('(expert_capacity - 1) / 4', 0, 1)} END AS automation_potential
  FROM flagged f LEFT JOIN occ_rank o USING (occupation)),
potential AS (
  SELECT *, market_scale * task_exposure * automation_potential AS economic_potential FROM (
    SELECT *, {_d(0.5)} * time_share + {_d(0.25)} * frequency_intensity + {_d(0.25)} * importance_intensity AS task_exposure
    FROM scaled)),
ep_stats AS (
  SELECT min(economic_potential) AS lo, max(economic_potential) AS hi FROM potential
  WHERE is_complete AND economic_potential IS NOT NULL),
roi_scores AS (
  SELECT p.*, CASE WHEN is_complete AND economic_potential IS NOT NULL
                   THEN CASE WHEN hi = lo THEN {_d(1.0)} ELSE (economic_potential - lo) / (hi - lo) END END AS roi_index
  FROM potential p, ep_stats),
zone_q AS (SELECT quantile_cont(roi_index, 0.4) AS q_lo, quantile_cont(roi_index, 0.75) AS q_hi FROM roi_scores),
roi_table AS (
  SELECT task_id, soc_code, occupation, task, wage, employment, frequency, importance, expert_capacity, n_experts,
         n_workers, worker_time AS time_cost_score, time_share, market_scale, frequency_intensity, importance_intensity,
         task_exposure, automation_potential, economic_potential, roi_index, is_complete,
         CASE WHEN NOT is_complete THEN 'insufficient_data'
              WHEN n_experts >= 3 AND n_workers >= 8 THEN 'high' ELSE 'medium' END AS data_confidence,
         CASE WHEN roi_index IS NULL THEN 'insufficient_data' WHEN roi_index >= q_hi THEN 'automate_now'
              WHEN roi_index >= q_lo THEN 'consider' ELSE 'monitor' END AS strategy_zone
  FROM roi_scores, zone_q)"""


def _mm(v: str, k: str) -> str:
    return f"CASE WHEN lo_{k} IS NULL OR hi_{k} IS NULL OR hi_{k} = lo_{k} THEN {_d(0.5)} ELSE ({v} - lo_{k}) / (hi_{k} - lo_{k}) END"


_AGENCY = [f"share_agency_{r}" for r in S.AGENCY_RESISTANCE_REASONS]
_W = [f"{_d(0.25)} * {c}" for c in S.FRICTION_COMPONENTS]

FRICTION_CTE = f"""fr_base AS (
  SELECT *, expert_capacity - worker_desire AS gap_raw,
         ({' + '.join(f'coalesce({a}, {_d(0)})' for a in _AGENCY)})
           / nullif({' + '.join(f'CASE WHEN {a} IS NOT NULL THEN 1 ELSE 0 END' for a in _AGENCY)}, 0) AS agency_raw
  FROM task_master WHERE has_expert_rating AND has_worker_rating),
fr_pos AS (SELECT *, CASE WHEN gap_raw IS NOT NULL THEN greatest(gap_raw, {_d(0)}) END AS gap_pos FROM fr_base),
fr_stats AS (
  SELECT min(gap_pos) AS lo_gap, max(gap_pos) AS hi_gap, min(worker_job_security) AS lo_sec, max(worker_job_security) AS hi_sec,
         min(worker_enjoyment) AS lo_enj, max(worker_enjoyment) AS hi_enj, min(agency_raw) AS lo_ag, max(agency_raw) AS hi_ag
  FROM fr_pos),
fr_comp AS (
  SELECT p.* EXCLUDE (gap_pos), {_mm('gap_pos', 'gap')} AS gap_component, {_d(1.0)} - ({_mm('worker_job_security', 'sec')}) AS security_component,
         {_mm('worker_enjoyment', 'enj')} AS enjoyment_component, {_mm('agency_raw', 'ag')} AS agency_component
  FROM fr_pos p, fr_stats),
fr_w AS (
  SELECT *, {', '.join(f'{w} AS w{i}' for i, w in enumerate(_W))} FROM fr_comp),
fr_scored AS (
  SELECT *, round_even(({' + '.join(f'coalesce(w{i}, {_d(0)})' for i in range(4))}) * {_d(100.0)} * {_d(100.0)}, 0) / {_d(100.0)} AS friction_score,
         CASE {' '.join(f"WHEN w{i} = greatest(w0, w1, w2, w3) THEN '{lab}'" for i, lab in enumerate(S.FRICTION_REASONS))} END AS main_reason
  FROM fr_w),
red_q AS (SELECT quantile_cont(friction_score, 0.75) AS q FROM fr_scored),
friction_scores AS (
  SELECT s.*, CASE WHEN friction_score >= q THEN 'red' ELSE 'green' END AS risk_flag FROM fr_scored s, red_q),
friction_table AS (
  SELECT task_id, occupation, task, expert_capacity, worker_desire, gap_raw, worker_job_security, worker_enjoyment,
         agency_raw, friction_score, risk_flag, main_reason, n_experts, n_workers
  FROM friction_scores)"""

_HITS = [
    " + ".join(f"CASE WHEN share_auto_{r} >= {_d(S.SHARE_ACTIVE_THRESHOLD)} THEN 1 ELSE 0 END" for r in reasons)
    for _, reasons in S.AGENT_ROLE_RULES
]
_SKILLS = ", ".join(
    f"CASE WHEN share_agency_{r} >= {_d(S.SHARE_ACTIVE_THRESHOLD)} THEN '{skill}' END" for r, skill in S.HUMAN_SKILL_RULES
)

RULES_CTE = f"""rule_hits AS (
  SELECT *, {', '.join(f'{h} AS h{i}' for i, h in enumerate(_HITS))} FROM task_master),
recs AS (
  SELECT task_id, occupation, task,
         CASE WHEN greatest(h0, h1, h2, h3) = 0 THEN 'manual_review'
              {' '.join(f"WHEN h{i} = greatest(h0, h1, h2, h3) THEN '{role}'" for i, (role, _) in enumerate(S.AGENT_ROLE_RULES))} END AS agent_role,
         CASE WHEN coalesce(worker_human_agency >= {_d(S.HUMAN_AGENCY_HIGH_THRESHOLD)}, false)
                   AND concat_ws(', ', {_SKILLS}) <> '' THEN concat_ws(', ', {_SKILLS}) ELSE '-' END AS human_skills
  FROM rule_hits)"""

PORTFOLIO_CTE = """portfolio_view AS (
  SELECT r.task_id, r.occupation, r.task, r.wage, r.roi_index, r.strategy_zone, r.data_confidence,
         f.friction_score, coalesce(f.risk_flag, 'insufficient_data') AS risk_flag, f.main_reason,
         coalesce(c.agent_role, 'manual_review') AS agent_role, coalesce(c.human_skills, '-') AS human_skills
  FROM roi_table r LEFT JOIN friction_table f USING (task_id) LEFT JOIN recs c USING (task_id))"""

SCORING_CTES = (*PREP_CTES, ROI_CTE, FRICTION_CTE, RULES_CTE, PORTFOLIO_CTE)

# preparation -------------------------------------------------------------------

CLEAN_TASKS_SQL = _with(CLEAN_TASKS_CTE) + "SELECT * FROM clean_tasks"
CLEAN_EXPERT_RATINGS_SQL = _with(CLEAN_EXPERT_CTE) + "SELECT * FROM clean_expert"
CLEAN_WORKER_RESPONSES_SQL = _with(CLEAN_WORKER_CTE) + "SELECT * FROM clean_worker"
CLEAN_WORKER_PROFILES_SQL = _with(CLEAN_PROFILES_CTE) + "SELECT * FROM clean_profiles"
DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM expert_ratings"
DEDUP_BY_KEY_SQL = """SELECT user_id, occupation, zip_code, experience, ai_suffering_attitude, submitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at, occupation NULLS FIRST, zip_code NULLS FIRST,
         experience NULLS FIRST, ai_suffering_attitude NULLS FIRST) AS _rn
  FROM (SELECT user_id, occupation, zip_code, experience, ai_suffering_attitude, submitted_at FROM worker_metadata))
WHERE _rn = 1"""
NORMALIZE_LIST_COLUMNS_SQL = f"SELECT task_id, {_list_text('skills')} AS skills, {_list_text('skill_ids')} AS skill_ids FROM task_statements"
NULL_SENTINEL_TEXT_SQL = (
    "SELECT response_id, user_id, "
    + ", ".join(f"{_sentinel(c)} AS {c}" for c in S.OTHER_REASON_COLUMNS)
    + " FROM worker_desires"
)
NORMALIZE_POSTAL_CODES_SQL = f"SELECT user_id, submitted_at, zip_code, {_postal('zip_code')} AS zip_clean FROM worker_metadata"

_PAIRS = f"""task_pairs AS (SELECT DISTINCT task_id, {_trim('occupation')} AS task_occupation FROM task_statements),
rating_pairs AS (
  SELECT DISTINCT 'expert_ratings' AS source, task_id, {_trim('occupation')} AS other_occupation FROM expert_ratings
  UNION ALL
  SELECT DISTINCT 'worker_desires' AS source, task_id, {_trim('occupation')} AS other_occupation FROM worker_desires)"""
LABEL_CONSISTENCY_SQL = (
    _with(_PAIRS)
    + """SELECT source, task_id, task_occupation, other_occupation
FROM task_pairs JOIN rating_pairs USING (task_id)
WHERE coalesce(task_occupation <> other_occupation, true)"""
)

COHORT_FILTER_SQL = _with(CLEAN_TASKS_CTE, COHORT_CTE) + "SELECT task_id, soc_code, occupation FROM cohort_tasks"
EXPERT_ROLLUP_SQL = _with(*PREP_CTES) + "SELECT * FROM expert_roll"
WORKER_ROLLUP_SQL = _with(*PREP_CTES) + "SELECT * FROM worker_roll"
TASK_MASTER_SQL = _with(*PREP_CTES) + "SELECT * FROM task_master"
BUILD_MASTER_TABLES_SQL = TASK_MASTER_SQL
WORKER_LEVEL_SQL = (
    _with(*PREP_CTES, CLEAN_PROFILES_CTE)
    + "SELECT w.*, p.* EXCLUDE (user_id, occupation) FROM cohort_worker w LEFT JOIN clean_profiles p USING (user_id)"
)

# ROI ------------------------------------------------------------------------------

_ROI_BASE = _with(*PREP_CTES, ROI_CTE)
COMPLETE_CASE_FLAG_SQL = _ROI_BASE + "SELECT task_id, is_complete FROM flagged"
SCOREABLE_FILTER_SQL = _with(*PREP_CTES) + "SELECT task_id, occupation FROM task_master WHERE has_expert_rating AND has_worker_rating"
MARKET_SCALE_SQL = _ROI_BASE + "SELECT task_id, market_scale FROM scaled"
ANCHOR_SCALE_SQL = _ROI_BASE + "SELECT task_id, frequency_intensity, importance_intensity, time_share, automation_potential FROM scaled"
ECONOMIC_POTENTIAL_SQL = _ROI_BASE + "SELECT task_id, task_exposure, economic_potential FROM potential"
MINMAX_SCALE_SQL = _ROI_BASE + "SELECT task_id, roi_index FROM roi_scores"
STRATEGY_ZONE_SQL = _ROI_BASE + "SELECT task_id, roi_index, strategy_zone FROM roi_table"
EVIDENCE_CONFIDENCE_SQL = _ROI_BASE + "SELECT task_id, data_confidence FROM roi_table"
ROI_TABLE_SQL = _ROI_BASE + "SELECT * FROM roi_table"
BUILD_ROI_OUTPUTS_SQL = ROI_TABLE_SQL
AVERAGE_RANK_SQL = (
    _ROI_BASE
    + """SELECT task_id, roi_rank, roi_rank / n AS roi_pct FROM (
  SELECT task_id,
         CASE WHEN roi_index IS NOT NULL THEN rank() OVER (ORDER BY roi_index) + (count(*) OVER (PARTITION BY roi_index) - 1) / 2.0 END AS roi_rank,
         count(roi_index) OVER () AS n
  FROM roi_table)"""
)

# friction -------------------------------------------------------------------------

_FR_BASE = _with(*PREP_CTES, FRICTION_CTE)
FRICTION_COMPONENTS_SQL = (
    _FR_BASE
    + "SELECT task_id, gap_raw, agency_raw, gap_component, security_component, enjoyment_component, agency_component FROM fr_comp"
)
FRICTION_SCORE_SQL = _FR_BASE + "SELECT task_id, friction_score, main_reason, risk_flag FROM friction_scores"
FRICTION_TABLE_SQL = _FR_BASE + "SELECT * FROM friction_table"
BUILD_FRICTION_OUTPUTS_SQL = FRICTION_TABLE_SQL
QUANTILE_THRESHOLDS_SQL = (
    _with(*PREP_CTES, ROI_CTE, FRICTION_CTE)
    + """SELECT 'roi_index' AS measure, 0.4::DOUBLE AS q, quantile_cont(roi_index, 0.4) AS value FROM roi_table
UNION ALL SELECT 'roi_index', 0.75::DOUBLE, quantile_cont(roi_index, 0.75) FROM roi_table
UNION ALL SELECT 'friction_score', 0.75::DOUBLE, quantile_cont(friction_score, 0.75) FROM friction_table"""
)
_GROUP_DIMS = " UNION ALL ".join(
    f"SELECT task_id, '{d}' AS dimension, {d} AS value FROM answers" for d in S.FRICTION_GROUP_DIMENSIONS
)
FRICTION_BY_GROUP_SQL = (
    _with(*PREP_CTES, CLEAN_PROFILES_CTE, FRICTION_CTE)
    + f""", answers AS (
  SELECT w.task_id, p.* EXCLUDE (user_id, occupation) FROM cohort_worker w LEFT JOIN clean_profiles p USING (user_id)),
stacked AS ({_GROUP_DIMS})
SELECT dimension, value, avg(friction_score) AS mean_score,
       round_even(avg(CASE WHEN risk_flag = 'red' THEN 1.0 ELSE 0.0 END) * 100.0 * 10.0, 0) / 10.0 AS pct_red,
       CAST(count(*) AS BIGINT) AS responses
FROM stacked JOIN friction_table USING (task_id)
WHERE value IS NOT NULL
GROUP BY dimension, value"""
)

# recommendations and portfolio ----------------------------------------------------

_ALL = _with(*SCORING_CTES)
AGENT_ROLE_SQL = _with(*PREP_CTES, RULES_CTE) + "SELECT task_id, agent_role FROM recs"
HUMAN_SKILLS_SQL = _with(*PREP_CTES, RULES_CTE) + "SELECT task_id, human_skills FROM recs"
RECOMMENDATIONS_SQL = _with(*PREP_CTES, RULES_CTE) + "SELECT DISTINCT occupation, task, agent_role, human_skills FROM recs"
PORTFOLIO_VIEW_SQL = _ALL + "SELECT * FROM portfolio_view"
STRATEGY_QUADRANT_SQL = (
    _ALL
    + """, scored AS (SELECT task_id, roi_index, friction_score FROM portfolio_view WHERE roi_index IS NOT NULL),
med AS (SELECT quantile_cont(roi_index, 0.5) AS rm, coalesce(quantile_cont(friction_score, 0.5), 50.0) AS fm FROM scored)
SELECT task_id, roi_index, friction_score,
       CASE WHEN friction_score IS NULL THEN 'insufficient_data'
            WHEN roi_index >= rm AND friction_score < fm THEN 'prioritize'
            WHEN roi_index >= rm AND friction_score >= fm THEN 'deploy_carefully'
            WHEN roi_index < rm AND friction_score < fm THEN 'not_urgent'
            ELSE 'do_not_automate' END AS quadrant
FROM scored, med"""
)
CATEGORY_COUNTS_SQL = (
    _ALL
    + """SELECT "column", value, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT 'occupation' AS "column", occupation AS value FROM portfolio_view
  UNION ALL SELECT 'strategy_zone', strategy_zone FROM portfolio_view
  UNION ALL SELECT 'agent_role', agent_role FROM portfolio_view
  UNION ALL SELECT 'main_reason', main_reason FROM portfolio_view)
WHERE value IS NOT NULL GROUP BY "column", value"""
)
ZONE_DISTRIBUTION_SQL = (
    _with(*PREP_CTES, ROI_CTE)
    + """SELECT z.strategy_zone, CAST(count(r.task_id) AS BIGINT) AS count
FROM (VALUES ('automate_now', 0), ('consider', 1), ('monitor', 2), ('insufficient_data', 3)) z(strategy_zone, pos)
LEFT JOIN roi_table r USING (strategy_zone) GROUP BY z.strategy_zone, z.pos ORDER BY z.pos"""
)
RED_REASON_COUNTS_SQL = (
    _ALL
    + "SELECT main_reason, CAST(count(*) AS BIGINT) AS count FROM portfolio_view WHERE risk_flag = 'red' AND main_reason IS NOT NULL GROUP BY main_reason"
)
BUSINESS_KPIS_SQL = (
    _ALL
    + """SELECT CAST(count(*) AS BIGINT) AS n_tasks, avg(roi_index) AS mean_roi,
       coalesce(100.0::DOUBLE * count(*) FILTER (WHERE strategy_zone = 'automate_now') / nullif(count(*), 0), 0.0::DOUBLE) AS pct_automate_now,
       coalesce(100.0::DOUBLE * count(*) FILTER (WHERE risk_flag = 'red') / nullif(count(*), 0), 0.0::DOUBLE) AS pct_red,
       CAST(count(*) FILTER (WHERE roi_index IS NOT NULL AND friction_score IS NULL) AS BIGINT) AS roi_without_friction
FROM portfolio_view"""
)
WORKFORCE_KPIS_SQL = (
    _ALL
    + """SELECT CAST(count(DISTINCT CASE WHEN agent_role <> 'manual_review' THEN agent_role END) AS BIGINT) AS n_roles,
       coalesce(100.0::DOUBLE * count(*) FILTER (WHERE agent_role = 'manual_review') / nullif(count(*), 0), 0.0::DOUBLE) AS pct_manual_review,
       CAST(count(*) FILTER (WHERE human_skills <> '-') AS BIGINT) AS n_with_skills
FROM portfolio_view"""
)
FILTER_FACETS_SQL = (
    _ALL
    + """SELECT o.occupation, b.wage_min, b.wage_max
FROM (SELECT DISTINCT occupation FROM portfolio_view WHERE occupation IS NOT NULL) o,
     (SELECT min(wage) AS wage_min, max(wage) AS wage_max FROM portfolio_view) b"""
)
PORTFOLIO_FILTER_SQL = (
    _ALL
    + "SELECT * FROM portfolio_view WHERE risk_flag IN ('red') AND (wage BETWEEN 60000 AND 120000 OR wage IS NULL)"
)
RANKED_DETAIL_SQL = (
    _ALL
    + "SELECT task_id, occupation, task, roi_index, strategy_zone, friction_score, risk_flag, agent_role FROM portfolio_view"
)
ROI_TOP_K_SQL = (
    _with(*PREP_CTES, ROI_CTE)
    + """SELECT CAST(row_number() OVER (ORDER BY roi_index DESC, task_id) AS BIGINT) AS rank, task_id, occupation, task, roi_index
FROM roi_table WHERE roi_index IS NOT NULL ORDER BY roi_index DESC, task_id LIMIT 10"""
)
FRICTION_TOP_K_SQL = (
    _FR_BASE
    + """SELECT CAST(row_number() OVER (ORDER BY friction_score DESC, task_id) AS BIGINT) AS rank, task_id, occupation,
       CASE WHEN length(task) <= 40 THEN task ELSE substr(task, 1, 40) || '...' END AS task_short, friction_score, risk_flag
FROM friction_table WHERE friction_score IS NOT NULL ORDER BY friction_score DESC, task_id LIMIT 10"""
)
OCCUPATION_SUMMARY_SQL = (
    _with(*PREP_CTES, ROI_CTE)
    + """SELECT occupation, CAST(count(*) AS BIGINT) AS n_tasks, quantile_cont(roi_index, 0.5) AS median_roi,
       avg(roi_index) AS mean_roi, max(roi_index) AS max_roi,
       CAST(count(*) FILTER (WHERE strategy_zone = 'automate_now') AS BIGINT) AS n_automate_now
FROM roi_table WHERE is_complete AND occupation IS NOT NULL GROUP BY occupation"""
)

# sensitivity ----------------------------------------------------------------------


def _spearman_select(group: str) -> str:
    """Spearman rho of columns x, y per ``group`` from a relation named ``pairs_xy``."""
    return f"""ranked_xy AS (
  SELECT {group}, rank() OVER (PARTITION BY {group} ORDER BY x) + (count(*) OVER (PARTITION BY {group}, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY {group} ORDER BY y) + (count(*) OVER (PARTITION BY {group}, y) - 1) / 2.0 AS ry
  FROM pairs_xy WHERE x IS NOT NULL AND y IS NOT NULL),
rho_xy AS (
  SELECT {group}, covar_pop(rx, ry) / nullif(sqrt(var_pop(rx) * var_pop(ry)), 0) AS rho, count(*) AS n
  FROM ranked_xy GROUP BY {group})"""


_FACTORS = ("market_scale", "task_exposure", "automation_potential", "time_share", "frequency_intensity", "importance_intensity")
COMPONENT_CORRELATION_SQL = (
    _with(*PREP_CTES, ROI_CTE)
    + ", pairs_xy AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS component, roi_index AS x, {f} AS y FROM roi_table WHERE is_complete" for f in _FACTORS)
    + "),\n"
    + _spearman_select("component")
    + "\nSELECT d.component, r.rho FROM (VALUES "
    + ", ".join(f"('{f}', {i})" for i, f in enumerate(_FACTORS))
    + ") d(component, pos) LEFT JOIN rho_xy r USING (component) ORDER BY d.pos"
)

_SCENARIOS = ", ".join(f"('{n}', {_d(a)}, {_d(b)}, {_d(c)}, {i})" for i, (n, (a, b, c)) in enumerate(S.EXPOSURE_SCENARIOS))
EXPOSURE_SENSITIVITY_SQL = (
    _with(*PREP_CTES, ROI_CTE)
    + f""", base AS (SELECT * FROM roi_table WHERE is_complete AND roi_index IS NOT NULL),
sc AS (SELECT * FROM (VALUES {_SCENARIOS}) v(scenario, w_time, w_frequency, w_importance, pos)),
long AS (
  SELECT scenario, task_id, roi_index,
         market_scale * (w_time * time_share + w_frequency * frequency_intensity + w_importance * importance_intensity)
           * automation_potential AS score
  FROM base, sc),
pairs_xy AS (SELECT scenario, score AS x, roi_index AS y FROM long),
{_spearman_select("scenario")},
top_s AS (SELECT scenario, task_id FROM (
  SELECT scenario, task_id, row_number() OVER (PARTITION BY scenario ORDER BY score DESC, task_id) AS r
  FROM long WHERE score IS NOT NULL) WHERE r <= 10),
top_b AS (SELECT task_id FROM base ORDER BY roi_index DESC, task_id LIMIT 10),
kept AS (SELECT scenario, count(*) AS n FROM top_s JOIN top_b USING (task_id) GROUP BY scenario)
SELECT sc.scenario, w_time, w_frequency, w_importance, r.rho, CAST(coalesce(kept.n, 0) AS BIGINT) AS top10_retained
FROM sc LEFT JOIN rho_xy r USING (scenario) LEFT JOIN kept USING (scenario) ORDER BY sc.pos"""
)

_MODEL_NAMES = ["base", *[m for m, _ in S.ADDITIVE_MODELS]]
_MODELS_LONG = " UNION ALL ".join(
    ["SELECT task_id, occupation, 'base' AS model, roi_index AS score FROM base"]
    + [
        f"SELECT task_id, occupation, '{m}', {_d(a)} * market_scale + {_d(b)} * task_exposure + {_d(c)} * automation_potential FROM base"
        for m, (a, b, c) in S.ADDITIVE_MODELS
    ]
)
_MODEL_BASE = (
    _with(*PREP_CTES, ROI_CTE)
    + f""", base AS (SELECT * FROM roi_table WHERE is_complete AND roi_index IS NOT NULL),
models AS ({_MODELS_LONG}),
model_pos AS (SELECT * FROM (VALUES {', '.join(f"('{m}', {i})" for i, m in enumerate(_MODEL_NAMES))}) v(model, pos))"""
)
MODEL_FORM_SENSITIVITY_SQL = (
    _MODEL_BASE
    + f""",
pairs_xy AS (
  SELECT a.model || '|' || b.model AS pair, a.score AS x, b.score AS y
  FROM models a JOIN models b USING (task_id) WHERE a.model <> b.model),
{_spearman_select("pair")}
SELECT a.model AS model_a, b.model AS model_b,
       CASE WHEN a.model = b.model THEN {_d(1.0)} ELSE r.rho END AS rho
FROM model_pos a CROSS JOIN model_pos b LEFT JOIN rho_xy r ON r.pair = a.model || '|' || b.model
ORDER BY a.pos, b.pos"""
)
STABLE_TOP_K_SQL = (
    _MODEL_BASE
    + f""",
tops AS (SELECT model, task_id FROM (
  SELECT model, task_id, row_number() OVER (PARTITION BY model ORDER BY score DESC, task_id) AS r
  FROM models WHERE score IS NOT NULL) WHERE r <= 10),
stable AS (SELECT task_id FROM tops GROUP BY task_id HAVING count(*) = {len(_MODEL_NAMES)})
SELECT task_id, occupation, {', '.join(f"max(CASE WHEN model = '{m}' THEN score END) AS {'roi_index' if m == 'base' else m}" for m in _MODEL_NAMES)}
FROM models WHERE task_id IN (SELECT task_id FROM stable)
GROUP BY task_id, occupation ORDER BY roi_index DESC, task_id"""
)


def _ols(y: str, x: str) -> str:
    pair = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xs, ys = f"CASE WHEN {pair} THEN {x} END", f"CASE WHEN {pair} THEN {y} END"
    slope = f"covar_pop({xs}, {ys}) / nullif(var_pop({xs}), 0)"
    return (
        f"{slope} AS slope, CASE WHEN ({slope}) IS NOT NULL THEN avg({ys}) - ({slope}) * avg({xs}) END AS intercept, "
        f"CASE WHEN ({slope}) IS NOT NULL THEN covar_pop({xs}, {ys}) * covar_pop({xs}, {ys}) / nullif(var_pop({xs}) * var_pop({ys}), 0) END AS r2, "
        f"CAST(count({xs}) AS BIGINT) AS n"
    )


OLS_TREND_SQL = (
    _with(*PREP_CTES, FRICTION_CTE)
    + f"""SELECT 'desire_on_capacity' AS fit, 'all' AS "group", {_ols('worker_desire', 'expert_capacity')} FROM task_master
UNION ALL
SELECT 'friction_on_gap', risk_flag, {_ols('friction_score', 'gap_raw')} FROM friction_table WHERE risk_flag IS NOT NULL GROUP BY risk_flag"""
)

# profiling and audits ---------------------------------------------------------------

_NUMERIC = [(c, t) for c, t in schemas.TASK_MASTER_COLUMNS if t in ("bigint", "double")]


def _miss(c: str, t: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if t == "double" else f"{c} IS NULL"


def _pct_sql(n: str) -> str:
    return f"coalesce(round(100.0 * {n} / nullif(count(*), 0), 2), 0.0)"


MISSING_SUMMARY_SQL = (
    _with(*PREP_CTES)
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {_miss(c, t)}) AS BIGINT) AS n_null, "
        f"{_pct_sql(f'count(*) FILTER (WHERE {_miss(c, t)})')} AS pct_null FROM task_master"
        for c, t in schemas.TASK_MASTER_COLUMNS
    )
)
NUMERIC_PROFILE_SQL = (
    _with(*PREP_CTES)
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", '{t}' AS dtype, CAST(count(*) FILTER (WHERE {_miss(c, t)}) AS BIGINT) AS n_null, "
        f"{_pct_sql(f'count(*) FILTER (WHERE {_miss(c, t)})')} AS pct_null, CAST(min({c}) AS DOUBLE) AS min, "
        f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, CAST(max({c}) AS DOUBLE) AS max FROM task_master"
        for c, t in _NUMERIC
    )
)
RATING_COVERAGE_SQL = (
    _with(*PREP_CTES)
    + " UNION ALL ".join(
        f"SELECT '{f}' AS flag, CAST(count(*) FILTER (WHERE {f}) AS BIGINT) AS n_true, "
        f"count(*) FILTER (WHERE {f}) / nullif(count(*), 0) AS share_true FROM task_master"
        for f in ("has_expert_rating", "has_worker_rating")
    )
)
MISSING_PATTERNS_SQL = (
    _with(*PREP_CTES)
    + "SELECT missing, CAST(count(*) AS BIGINT) AS n_tasks FROM (SELECT concat_ws(', ', "
    + ", ".join(f"CASE WHEN {_miss(c, 'double')} THEN '{c}' END" for c in S.ROI_REQUIRED_COLUMNS)
    + ") AS missing FROM task_master) WHERE missing <> '' GROUP BY missing"
)
_HIST_VALUES = " UNION ALL ".join(
    [f"SELECT '{m}' AS measure, 'all' AS \"group\", 20 AS bins, CAST({m} AS DOUBLE) AS x FROM task_master" for m in ("expert_capacity", "worker_desire", "worker_job_security", "worker_enjoyment")]
    + [f"SELECT '{m}', 'all', 15, {m} FROM roi_table WHERE is_complete" for m in ("market_scale", "task_exposure", "automation_potential", "roi_index")]
    + ["SELECT 'friction_score', risk_flag, 20, friction_score FROM friction_table WHERE risk_flag IS NOT NULL"]
)
HISTOGRAM_SQL = (
    _with(*PREP_CTES, ROI_CTE, FRICTION_CTE)
    + f""", hv AS (SELECT * FROM ({_HIST_VALUES}) WHERE x IS NOT NULL AND NOT isnan(x)),
hs AS (SELECT measure, "group", min(x) AS mn, max(x) AS mx, max(bins) AS bins FROM hv GROUP BY measure, "group"),
hn AS (SELECT *, CASE WHEN mx = mn THEN 1 ELSE bins END AS n, (mx - mn) / (CASE WHEN mx = mn THEN 1 ELSE bins END) AS w FROM hs),
he AS (SELECT measure, "group", CAST(b AS BIGINT) AS bin, mn + b * w AS lo, mn + (b + 1) * w AS hi, n
       FROM hn, range(0, n) t(b)),
hc AS (SELECT measure, "group", bin, count(*) AS c FROM hv JOIN he USING (measure, "group")
       WHERE x >= lo AND (x < hi OR bin = n - 1) GROUP BY ALL)
SELECT measure, "group", bin, lo, hi, CAST(coalesce(c, 0) AS BIGINT) AS count
FROM he LEFT JOIN hc USING (measure, "group", bin)"""
)
OUTPUT_INVARIANTS_SQL = (
    _with(*PREP_CTES, ROI_CTE)
    + """SELECT count(*) = count(DISTINCT task_id) AS ids_unique,
       count(*) FILTER (WHERE is_complete AND roi_index IS NOT NULL AND NOT (roi_index BETWEEN 0 AND 1)) = 0 AS complete_in_range,
       count(*) FILTER (WHERE NOT is_complete AND roi_index IS NOT NULL) = 0 AS incomplete_unscored
FROM roi_table"""
)
_AUDIT = [
    *[(f"raw_rows_{t}", f"(SELECT count(*) FROM {t})") for t in ("task_statements", "expert_ratings", "worker_desires", "worker_metadata")],
    ("clean_rows_expert_ratings", "(SELECT count(*) FROM clean_expert)"),
    ("clean_rows_worker_desires", "(SELECT count(*) FROM clean_worker)"),
    ("duplicates_dropped_expert_ratings", "(SELECT count(*) FROM expert_ratings) - (SELECT count(*) FROM clean_expert)"),
    ("duplicates_dropped_worker_desires", "(SELECT count(*) FROM worker_desires) - (SELECT count(*) FROM clean_worker)"),
    ("profiles_kept", "(SELECT count(*) FROM clean_profiles)"),
    ("tasks_missing_wage", "(SELECT count(*) FILTER (WHERE wage_missing) FROM clean_tasks)"),
    ("occupations_before_cohort", "(SELECT count(DISTINCT occupation) FROM clean_tasks)"),
    ("tasks_before_cohort", "(SELECT count(DISTINCT task_id) FROM clean_tasks)"),
    ("occupations_after_cohort", "(SELECT count(DISTINCT occupation) FROM task_master)"),
    ("tasks_after_cohort", "(SELECT count(DISTINCT task_id) FROM task_master)"),
    ("unscoreable_tasks", "(SELECT count(*) FILTER (WHERE NOT (has_expert_rating AND has_worker_rating)) FROM task_master)"),
    ("red_tasks", "(SELECT count(*) FILTER (WHERE risk_flag = 'red') FROM friction_table)"),
    ("complete_tasks", "(SELECT count(*) FILTER (WHERE is_complete) FROM roi_table)"),
]
STAGE_ROW_AUDIT_SQL = (
    _with(*PREP_CTES, CLEAN_PROFILES_CTE, ROI_CTE, FRICTION_CTE)
    + " UNION ALL ".join(f"SELECT '{m}' AS metric, CAST({e} AS BIGINT) AS value" for m, e in _AUDIT)
)

# segments, releases and raters -----------------------------------------------------

SKILL_EXPOSURE_SQL = (
    _with(*PREP_CTES, ROI_CTE, FRICTION_CTE)
    + f""", named AS (
  SELECT DISTINCT task_id, occupation, {_trim('part')} AS skill
  FROM (SELECT task_id, occupation, unnest(string_split(skills, '; ')) AS part FROM task_master)
  WHERE {_trim('part')} <> '')
SELECT skill, CAST(count(*) AS BIGINT) AS n_tasks, CAST(count(DISTINCT n.occupation) AS BIGINT) AS n_occupations,
       avg(roi_index) AS mean_roi, CAST(count(*) FILTER (WHERE strategy_zone = 'automate_now') AS BIGINT) AS n_automate_now,
       avg(friction_score) AS mean_friction, CAST(count(*) FILTER (WHERE risk_flag = 'red') AS BIGINT) AS n_red
FROM named n LEFT JOIN roi_table r ON r.task_id = n.task_id LEFT JOIN friction_table f ON f.task_id = n.task_id
GROUP BY skill"""
)


def _release_sql(until: str | None) -> str:
    """Each cohort task's scores, from the ratings received before ``until`` if it is given."""
    ctes = _with(*PREP_CTES, ROI_CTE, FRICTION_CTE)
    for t in ("expert_ratings", "worker_desires"):
        if until:
            ctes = ctes.replace(f"FROM {t})", f"FROM {t} WHERE received_at < TIMESTAMP '{until}')")
    return ctes + (
        "SELECT r.task_id, roi_index AS roi, strategy_zone AS zone, friction_score AS friction, risk_flag AS risk "
        "FROM roi_table r LEFT JOIN friction_table f ON f.task_id = r.task_id"
    )


SCORE_CHANGE_REPORT_SQL = f"""SELECT a.task_id, b.roi AS roi_before, a.roi AS roi_after, b.zone AS zone_before, a.zone AS zone_after,
       b.zone IS DISTINCT FROM a.zone AS zone_changed, b.friction AS friction_before, a.friction AS friction_after,
       b.risk AS risk_before, a.risk AS risk_after, b.risk IS DISTINCT FROM a.risk AS risk_changed
FROM ({_release_sql(None)}) a JOIN ({_release_sql('2025-01-01 00:00:00')}) b ON a.task_id = b.task_id"""


def _alpha_sql(source: str, table: str, measure: str) -> str:
    units = f"SELECT task_id, {measure} AS x, count({measure}) OVER t AS n, var_samp({measure}) OVER t AS v FROM {table} WHERE {measure} IS NOT NULL WINDOW t AS (PARTITION BY task_id)"
    return (
        f"SELECT '{source}' AS source, '{measure}' AS measure, CAST(count(DISTINCT task_id) AS BIGINT) AS n_tasks, "
        f"CAST(count(x) AS BIGINT) AS n_ratings, CASE WHEN min(x) < max(x) THEN 1 - avg(v) / var_samp(x) END AS alpha "
        f"FROM ({units}) WHERE n >= 2"
    )


RATER_AGREEMENT_SQL = _with(*PREP_CTES) + " UNION ALL ".join(
    [_alpha_sql("expert_ratings", "cohort_expert", m) for m in S.EXPERT_RATINGS]
    + [_alpha_sql("worker_desires", "cohort_worker", m) for m in S.WORKER_RATINGS]
)


def _problems_sql(source: str, ratings, unknown_worker: str) -> str:
    off = " OR ".join(f"coalesce(NOT isnan({r}) AND ({r} < 1 OR {r} > 5), false)" for r in ratings)
    return f"""SELECT '{source}' AS source, task_id, user_id, received_at, concat_ws(', ',
         CASE WHEN task_id NOT IN (SELECT task_id FROM task_statements) THEN 'unknown_task' END, {unknown_worker},
         CASE WHEN ({_DAY}) IS NULL THEN 'unreadable_date' END, CASE WHEN {off} THEN 'off_scale' END) AS problems FROM {source}"""


QUARANTINE_RATINGS_SQL = f"""SELECT * FROM ({_problems_sql('expert_ratings', S.EXPERT_RATINGS, 'NULL')}
UNION ALL {_problems_sql('worker_desires', S.WORKER_RATINGS, f"CASE WHEN {_trim('user_id')} NOT IN (SELECT {_trim('user_id')} FROM worker_metadata WHERE user_id IS NOT NULL) THEN 'unknown_worker' END")})
WHERE problems <> ''"""

# CSV edges ------------------------------------------------------------------------

CSV_PROCESSED_SCAN_SQL = TASK_MASTER_SQL
CSV_SINK_BOM_SQL = _FR_BASE + "SELECT task_id, friction_score, risk_flag, main_reason FROM friction_table"
CSV_SINK_FIXED_PRECISION_SQL = (
    _ROI_BASE
    + """SELECT CAST(task_id AS VARCHAR) AS task_id, printf('%.6f', roi_index) AS roi_index,
       printf('%.6f', market_scale) AS market_scale, strategy_zone FROM roi_table"""
)
