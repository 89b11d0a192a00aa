"""Named queries over a folder of raw survey tables.

Every function takes ``(spark, folder)``, reads the four raw tables from
``folder`` (``<name>.parquet``) and returns a lazy DataFrame; nothing is
collected.  They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..operators import (
    adjustment,
    cleaning,
    cohort,
    comments,
    friction,
    portfolio,
    profiling,
    raters,
    releases,
    roi,
    rules,
    segments,
    sensitivity,
    waves,
)
from ..session import checkpoint_root, materialize, new_output_dir
from ..sources import csv as csv_io
from ..sources.stage_store import OutputSet
from . import jobs
from .workbench import Workbench


def _wb(spark: SparkSession, folder: str) -> Workbench:
    return Workbench(spark, folder)


# preparation -------------------------------------------------------------------


def clean_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed task rows with parsed month, joined skill lists and missing-value flags."""
    return _wb(spark, folder).clean_tasks


def clean_expert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned expert ratings without repeated rows."""
    return _wb(spark, folder).clean_expert


def clean_worker_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned worker answers without repeated rows."""
    return _wb(spark, folder).clean_worker


def clean_worker_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned worker profiles, one per worker."""
    return _wb(spark, folder).clean_profiles


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw expert rating rows."""
    return cleaning.dedup_rows(_wb(spark, folder).raw.expert_ratings)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """First (earliest) profile submission per raw worker id."""
    meta = _wb(spark, folder).raw.worker_metadata.select(
        "user_id", "occupation", "zip_code", "experience", "ai_suffering_attitude", "submitted_at"
    )
    return cleaning.dedup_by_key(meta, ["user_id"], ["submitted_at"])


def normalize_list_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Skill list literals of task statements as '; '-joined text."""
    return cleaning.normalize_list_columns(_wb(spark, folder).raw.task_statements.select("task_id", "skills", "skill_ids"))


def null_sentinel_text(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text reasons with blank and FALSE sentinels as NULL."""
    raw = _wb(spark, folder).raw.worker_desires
    return cleaning.null_sentinel_text(raw.select("response_id", "user_id", *S.OTHER_REASON_COLUMNS))


def normalize_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Worker postal codes normalised to five-digit text where numeric."""
    raw = _wb(spark, folder).raw.worker_metadata
    return cleaning.normalize_postal_codes(raw.select("user_id", "submitted_at", "zip_code"))


def repair_text_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text reasons with Windows-1252 mis-decoding undone."""
    from ..functions.text import repair_mojibake

    raw = _wb(spark, folder).raw.worker_desires
    return raw.select("response_id", "user_id", *[repair_mojibake(F.col(c)).alias(c) for c in S.OTHER_REASON_COLUMNS])


def label_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks whose title in a rating table disagrees with the task statement's title."""
    return _wb(spark, folder).label_consistency


def cohort_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks of the 18 information-technology occupation codes."""
    return _wb(spark, folder).cohort_tasks.select("task_id", "soc_code", "occupation")


def expert_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).expert_rollup


def worker_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).worker_rollup


def task_master(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).task_master.orderBy("occupation", "task_id")


def worker_level(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).worker_level


def complete_case_flag(spark: SparkSession, folder: str) -> DataFrame:
    return roi.complete_case_flag(_wb(spark, folder).task_master).select("task_id", "is_complete")


def scoreable_filter(spark: SparkSession, folder: str) -> DataFrame:
    return friction.scoreable_filter(_wb(spark, folder).task_master).select("task_id", "occupation")


# ROI ------------------------------------------------------------------------------


def market_scale(spark: SparkSession, folder: str) -> DataFrame:
    flagged = roi.complete_case_flag(_wb(spark, folder).task_master)
    return roi.market_scale(flagged).select("task_id", "market_scale")


def anchor_scale(spark: SparkSession, folder: str) -> DataFrame:
    flagged = roi.complete_case_flag(_wb(spark, folder).task_master)
    return roi.anchor_scale(flagged).select(
        "task_id", "frequency_intensity", "importance_intensity", "time_share", "automation_potential"
    )


def economic_potential(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).roi_scores.select("task_id", "task_exposure", "economic_potential")


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).roi_scores.select("task_id", "roi_index")


def quantile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return roi.roi_quantiles(wb.roi_scores).unionByName(friction.friction_quantiles(wb.friction_scores))


def approx_quantile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Cut-off quantiles from a bounded-memory sketch, for very large task sets."""
    wb = _wb(spark, folder)
    return roi.approx_roi_quantiles(wb.roi_scores).unionByName(friction.approx_friction_quantiles(wb.friction_scores))


def strategy_zone(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).roi_table.select("task_id", "roi_index", "strategy_zone")


def evidence_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return roi.evidence_confidence(roi.complete_case_flag(_wb(spark, folder).task_master)).select(
        "task_id", "data_confidence"
    )


def roi_table(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: every cohort task's ROI index, strategy zone and evidence label."""
    return roi.order_by_roi(_wb(spark, folder).roi_table)


def average_rank(spark: SparkSession, folder: str) -> DataFrame:
    return roi.roi_average_rank(_wb(spark, folder).roi_table)


# friction -------------------------------------------------------------------------


def friction_components(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).friction_scores.select(
        "task_id", "gap_raw", "agency_raw", *S.FRICTION_COMPONENTS
    )


def friction_score(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).friction_scores.select("task_id", "friction_score", "main_reason", "risk_flag")


def friction_table(spark: SparkSession, folder: str) -> DataFrame:
    return friction.order_by_friction(_wb(spark, folder).friction_table)


def friction_by_group(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return friction.friction_by_group(wb.friction_table, wb.worker_level).orderBy(
        "dimension", F.col("mean_score").desc(), "value"
    )


# segments, releases and raters ------------------------------------------------------

# The first yearly release of the survey holds what was received before this time.
FIRST_RELEASE_UNTIL = "2025-01-01 00:00:00"


def sector_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every task of every occupation, scored within its sector."""
    return segments.sector_scores(_wb(spark, folder).full_master)


def skill_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """For each skill, automation priority and worker resistance of the cohort tasks that need it."""
    wb = _wb(spark, folder)
    return segments.skill_exposure(wb.task_master, wb.roi_table, wb.friction_table)


def score_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort task's scores and labels in the first release and in the full one."""
    return releases.score_changes(_wb(spark, folder).release_masters(FIRST_RELEASE_UNTIL))


def rater_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far experts, and workers, agree on each rating of the cohort's tasks."""
    wb = _wb(spark, folder)
    return raters.rater_agreement(wb.cohort_expert, wb.cohort_worker)


def desire_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which other ratings go with wanting a task automated, among workers who do the same task."""
    return raters.desire_drivers(_wb(spark, folder).cohort_worker)


def quarantine_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Check all incoming ratings, store passing and failing rows apart, and return the failing ones."""
    return spark.read.parquet(jobs.quarantine_ratings(spark, folder, _jobs_root(spark)).quarantine)


# recommendations and portfolio ----------------------------------------------------


def agent_role(spark: SparkSession, folder: str) -> DataFrame:
    return rules.agent_role(_wb(spark, folder).task_master)


def human_skills(spark: SparkSession, folder: str) -> DataFrame:
    return rules.human_skills(_wb(spark, folder).task_master)


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return rules.recommendations(_wb(spark, folder).task_master)


def _view(wb: Workbench) -> DataFrame:
    return wb.portfolio_view


def portfolio_view(spark: SparkSession, folder: str) -> DataFrame:
    return _view(_wb(spark, folder))


def action_plan_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.action_plan_prompts(_view(_wb(spark, folder)))


def strategy_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.strategy_quadrant(_view(_wb(spark, folder)))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.category_counts(_view(_wb(spark, folder)))


def zone_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.zone_distribution(_wb(spark, folder).roi_table)


def red_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.red_reason_counts(_view(_wb(spark, folder)))


def business_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.business_kpis(_view(_wb(spark, folder)))


def workforce_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.workforce_kpis(_view(_wb(spark, folder)))


def filter_facets(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.filter_facets(_view(_wb(spark, folder)))


def portfolio_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Red tasks with a wage from 60,000 to 120,000 or unknown."""
    return portfolio.portfolio_filter(_view(_wb(spark, folder)), risks=["red"], wage_range=(60000.0, 120000.0))


def portfolio_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard figure, and the selected tasks with their places, for tasks paid up to 150,000 a year."""
    selection = portfolio.Selection(wage_range=(0.0, 150_000.0))
    view = materialize(_view(_wb(spark, folder)), "portfolio-view")
    return portfolio.dashboard_figures(portfolio.dashboard_refresh(view, selection))


def ranked_detail(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.ranked_detail(_view(_wb(spark, folder)))


def roi_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.roi_top_k(_wb(spark, folder).roi_table)


def friction_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.friction_top_k(_wb(spark, folder).friction_table)


def occupation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.occupation_summary(_wb(spark, folder).roi_table)


# sensitivity -----------------------------------------------------------------------


def pca_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed friction weight schemes and the data-driven ``pca`` scheme."""
    return _wb(spark, folder).weight_schemes


def scheme_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every scoreable task's friction rescored under each weight scheme."""
    return _wb(spark, folder).scheme_scores.select("task_id", "scheme", "score")


def top_k_per_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 highest-friction tasks of every weight scheme, stacked."""
    return _wb(spark, folder).scheme_top.orderBy("scheme", "rank")


def top_k_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks shared by the top-15 lists of each pair of weight schemes."""
    wb = _wb(spark, folder)
    return sensitivity.top_k_overlap(wb.scheme_top, wb.scheme_pairs).orderBy("_pair").drop("_pair")


def scheme_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman rho, p-value and top-15 overlap for each pair of weight schemes."""
    wb = _wb(spark, folder)
    return sensitivity.scheme_agreement(wb.scheme_scores, wb.scheme_top, wb.scheme_pairs).orderBy("_pair").drop("_pair")


def component_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman rho of the ROI index with each of its factors."""
    return sensitivity.component_correlation(_wb(spark, folder).roi_table)


def exposure_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """ROI rank agreement and top-10 retention under five exposure weightings."""
    return sensitivity.exposure_sensitivity(_wb(spark, folder).roi_table)


def model_form_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman matrix of the product ROI model and three additive models."""
    return sensitivity.model_form_sensitivity(_wb(spark, folder).roi_table)


def stable_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks in the top 10 of the base ROI and all three additive models."""
    return sensitivity.stable_top_k(_wb(spark, folder).roi_table)


def ols_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend lines of desire on capacity and friction on raw gap."""
    wb = _wb(spark, folder)
    return sensitivity.ols_trend(wb.task_master, wb.friction_table)


# rollout and evidence --------------------------------------------------------------


def deployment_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Rollout waves of tasks by automation worth and worker resistance."""
    wb = _wb(spark, folder)
    return waves.deployment_waves(wb.roi_table, wb.friction_table)


def comment_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Words and phrases that set comments on high-resistance tasks apart."""
    wb = _wb(spark, folder)
    return comments.comment_phrases(wb.cohort_worker, wb.friction_table)


def rater_adjusted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Task ratings and resistance, corrected for people who rate everything high or low."""
    wb = _wb(spark, folder)
    return adjustment.rater_adjusted_scores(wb.task_master, wb.cohort_expert, wb.cohort_worker, wb.friction_table)


# profiling and audits -------------------------------------------------------------


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and percent of every task master column."""
    return profiling.missing_summary(_wb(spark, folder).task_master)


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, missing values, minimum, median and maximum of numeric master columns."""
    return profiling.numeric_profile(_wb(spark, folder).task_master)


def rating_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many cohort tasks have expert and worker ratings."""
    return profiling.rating_coverage(_wb(spark, folder).task_master)


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks counted by which required ROI inputs are missing."""
    return profiling.missing_patterns(_wb(spark, folder).task_master)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width bin counts of ratings, ROI measures and friction scores."""
    wb = _wb(spark, folder)
    return profiling.histogram(profiling.histogram_values(wb.task_master, wb.roi_table, wb.friction_table))


def output_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Invariants of the ROI table: unique ids, scores in range, none on incomplete tasks."""
    return profiling.output_invariants(_wb(spark, folder).roi_table)


def stage_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts through preparation and scoring as named metrics."""
    wb = _wb(spark, folder)
    raw = {
        "task_statements": wb.raw.task_statements,
        "expert_ratings": wb.raw.expert_ratings,
        "worker_desires": wb.raw.worker_desires,
        "worker_metadata": wb.raw.worker_metadata,
    }
    expert = cleaning.clean_expert_ratings(wb.raw.expert_ratings, dedup=False)
    worker = cleaning.clean_worker_responses(wb.raw.worker_desires, dedup=False)
    return profiling.stage_row_audit(
        raw, wb.clean_tasks, expert, worker, wb.clean_profiles, wb.task_master, wb.friction_table, wb.roi_table
    )


# whole jobs and CSV edges ------------------------------------------------------------


def _jobs_root(spark: SparkSession) -> str:
    return new_output_dir(spark, "jobs")


def build_master_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preparation job and return the stored task master."""
    outs = jobs.build_master_tables(spark, folder, _jobs_root(spark))
    return spark.read.parquet(outs.task_master).orderBy("occupation", "task_id")


def build_roi_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Run preparation and the ROI job; return the stored ROI table."""
    root = _jobs_root(spark)
    prepared = jobs.build_master_tables(spark, folder, root)
    outs = jobs.build_roi_outputs(spark, prepared.task_master, root)
    return roi.order_by_roi(spark.read.parquet(outs.roi_table))


def build_friction_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Run preparation and the friction job; return the stored friction table."""
    root = _jobs_root(spark)
    prepared = jobs.build_master_tables(spark, folder, root)
    outs = jobs.build_friction_outputs(spark, prepared.task_master, prepared.worker_level, root)
    return friction.order_by_friction(spark.read.parquet(outs.friction_table))


def build_sensitivity_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Run preparation and the sensitivity job; return the stored pairwise agreement."""
    root = _jobs_root(spark)
    prepared = jobs.build_master_tables(spark, folder, root)
    outs = jobs.build_sensitivity_outputs(spark, prepared.task_master, root)
    return spark.read.parquet(outs.scheme_agreement).orderBy("_pair").drop("_pair")


def csv_processed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The task master read back from its stored CSV export with declared types."""
    prepared = jobs.build_master_tables(spark, folder, _jobs_root(spark))
    return jobs.read_master(spark, prepared.task_master_csv, "csv")


def csv_sink_bom(spark: SparkSession, folder: str) -> DataFrame:
    """Write the friction table as headered CSV with a byte-order mark, in place of earlier exports; return what was written."""
    table = _wb(spark, folder).friction_table
    out = OutputSet(spark, f"{checkpoint_root(spark)}/exports", "friction_table")
    path = csv_io.write_csv_bom(table, out.path("csv"))
    out.publish()
    return csv_io.read_csv_typed(spark, path, table.schema).select("task_id", "friction_score", "risk_flag", "main_reason")


def csv_sink_fixed_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ROI table as CSV with six-decimal floats, in place of earlier exports; return the written text."""
    table = _wb(spark, folder).roi_table
    out = OutputSet(spark, f"{checkpoint_root(spark)}/exports", "roi_table")
    path = csv_io.write_csv_fixed_precision(table, out.path("csv"))
    out.publish()
    return csv_io.read_csv_text(spark, path, table.columns).select("task_id", "roi_index", "market_scale", "strategy_zone")
