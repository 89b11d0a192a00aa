"""The scored portfolio and the figures a dashboard shows for it.

``portfolio_view`` joins ROI, friction and recommendations into one row per
task; every other operator here summarises a (possibly filtered) view.
Summaries are single aggregates or small grouped counts; the only sorts are
where the order is the result (ranked listings, top-k).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.ranking import average_rank, exact_quantiles
from ..functions.text import shorten

PORTFOLIO_COLUMNS = (
    "task_id",
    "occupation",
    "task",
    "wage",
    "roi_index",
    "strategy_zone",
    "data_confidence",
    "friction_score",
    "risk_flag",
    "main_reason",
    "agent_role",
    "human_skills",
)


def portfolio_view(roi: DataFrame, friction: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One row per ROI task with its friction and recommendations, joined by task id.

    Same-text tasks stay separate.  A task without friction gets risk
    ``insufficient_data``; without a role ``manual_review``; without skills ``-``.
    """
    view = (
        roi.select("task_id", "occupation", "task", "wage", "roi_index", "strategy_zone", "data_confidence")
        .join(friction.select("task_id", "friction_score", "risk_flag", "main_reason"), "task_id", "left")
        .join(recommendations.select("task_id", "agent_role", "human_skills"), "task_id", "left")
    )
    return view.withColumns(
        {
            "risk_flag": F.coalesce(F.col("risk_flag"), F.lit(S.INSUFFICIENT)),
            "agent_role": F.coalesce(F.col("agent_role"), F.lit(S.MANUAL_REVIEW)),
            "human_skills": F.coalesce(F.col("human_skills"), F.lit(S.NO_SKILLS)),
        }
    ).select(*PORTFOLIO_COLUMNS)


def portfolio_filter(
    view: DataFrame,
    occupations: Sequence[str] = (),
    risks: Sequence[str] = (),
    wage_range: tuple[float, float] | None = None,
    task_id: int | None = None,
) -> DataFrame:
    """Filter by occupation and risk lists (empty means no filter), wage range and task id.

    The wage range is inclusive and keeps tasks whose wage is unknown.
    Scores are not recomputed.
    """
    cond = F.lit(True)
    if occupations:
        cond = cond & F.col("occupation").isin(list(occupations))
    if risks:
        cond = cond & F.col("risk_flag").isin(list(risks))
    if wage_range is not None:
        lo, hi = wage_range
        cond = cond & (F.col("wage").between(float(lo), float(hi)) | F.col("wage").isNull())
    if task_id is not None:
        cond = cond & (F.col("task_id") == F.lit(int(task_id)))
    return view.where(cond)


def _percent(count: Column, total: Column) -> Column:
    """``100 x count / total``, 0 when there are no rows."""
    return F.coalesce(F.try_divide(F.lit(100.0) * count, total), F.lit(0.0))


def business_kpis(view: DataFrame) -> DataFrame:
    """Task count, mean ROI, percent to automate now, percent red, ROI-but-no-friction count."""
    n = F.count(F.lit(1))
    return view.agg(
        n.alias("n_tasks"),
        F.avg("roi_index").alias("mean_roi"),
        _percent(F.count_if(F.col("strategy_zone") == "automate_now"), n).alias("pct_automate_now"),
        _percent(F.count_if(F.col("risk_flag") == "red"), n).alias("pct_red"),
        F.count_if(F.col("roi_index").isNotNull() & F.col("friction_score").isNull()).alias("roi_without_friction"),
    )


def workforce_kpis(view: DataFrame) -> DataFrame:
    """Distinct suggested roles, percent needing manual review, tasks with a skill suggestion."""
    role = F.col("agent_role")
    return view.agg(
        F.count_distinct(F.when(role != S.MANUAL_REVIEW, role)).alias("n_roles"),
        _percent(F.count_if(role == S.MANUAL_REVIEW), F.count(F.lit(1))).alias("pct_manual_review"),
        F.count_if(F.col("human_skills") != S.NO_SKILLS).alias("n_with_skills"),
    )


def filter_facets(view: DataFrame) -> DataFrame:
    """Distinct non-NULL occupations with the overall wage bounds on every row."""
    bounds = view.agg(F.min("wage").alias("wage_min"), F.max("wage").alias("wage_max"))
    occupations = view.select("occupation").where(F.col("occupation").isNotNull()).distinct()
    return occupations.crossJoin(F.broadcast(bounds))


def strategy_quadrant(view: DataFrame, default_friction_median: float = S.DEFAULT_FRICTION_MEDIAN) -> DataFrame:
    """Quadrant of each task with an ROI score, split at the ROI and friction medians.

    A value equal to its median counts as high; tasks without friction get
    ``insufficient_data``; the friction median falls back to 50.
    """
    scored = view.where(F.col("roi_index").isNotNull()).select("task_id", "roi_index", "friction_score")
    medians = (
        exact_quantiles(scored, "roi_index", [0.5])
        .select(F.col("value").alias("_roi_med"))
        .crossJoin(exact_quantiles(scored, "friction_score", [0.5]).select(F.col("value").alias("_fr_med")))
    )
    roi_high = F.col("roi_index") >= F.col("_roi_med")
    fr_high = F.col("friction_score") >= F.coalesce(F.col("_fr_med"), F.lit(float(default_friction_median)))
    quadrant = (
        F.when(F.col("friction_score").isNull(), F.lit(S.INSUFFICIENT))
        .when(roi_high & ~fr_high, F.lit("prioritize"))
        .when(roi_high & fr_high, F.lit("deploy_carefully"))
        .when(~roi_high & ~fr_high, F.lit("not_urgent"))
        .otherwise(F.lit("do_not_automate"))
    )
    return scored.crossJoin(F.broadcast(medians)).select("task_id", "roi_index", "friction_score", quadrant.alias("quadrant"))


def ranked_detail(view: DataFrame) -> DataFrame:
    """Eight-column listing by ROI index descending, unscored tasks last."""
    return view.select(
        "task_id", "occupation", "task", "roi_index", "strategy_zone", "friction_score", "risk_flag", "agent_role"
    ).orderBy(F.col("roi_index").desc_nulls_last(), F.col("task_id"))


def top_k(df: DataFrame, score: str, k: int, columns: Sequence[str | Column]) -> DataFrame:
    """The ``k`` highest non-NULL ``score`` rows, ties by smaller task id, numbered from 1.

    The limit runs as a per-partition top-k before one small final merge, so
    only ``k`` rows per partition move.
    """
    order = [F.col(score).desc(), F.col("task_id")]
    top = df.where(F.col(score).isNotNull()).orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), *columns).orderBy("rank")


def roi_top_k(roi: DataFrame, k: int = S.ROI_TOP_K) -> DataFrame:
    return top_k(roi, "roi_index", k, ["task_id", "occupation", "task", "roi_index"])


def friction_top_k(friction: DataFrame, k: int = S.ROI_TOP_K, width: int = 40) -> DataFrame:
    return top_k(
        friction,
        "friction_score",
        k,
        ["task_id", "occupation", shorten(F.col("task"), width).alias("task_short"), "friction_score", "risk_flag"],
    )


def category_counts(
    view: DataFrame, columns: Sequence[str] = ("occupation", "strategy_zone", "agent_role", "main_reason")
) -> DataFrame:
    """Frequency of every non-NULL value of each column, by count descending."""
    stacked = view.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias(
            "_c"
        )
    ).select("_c.column", "_c.value")
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "column", "value")
    )


def zone_distribution(roi: DataFrame, zones: Sequence[str] = S.STRATEGY_ZONES) -> DataFrame:
    """Task count per strategy zone over the fixed zone list, 0 for absent zones."""
    spark = roi.sparkSession
    domain = spark.createDataFrame([(z, i) for i, z in enumerate(zones)], "strategy_zone string, _pos int")
    counts = roi.groupBy("strategy_zone").agg(F.count(F.lit(1)).alias("count"))
    return (
        F.broadcast(domain)
        .join(counts, "strategy_zone", "left")
        .select("strategy_zone", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def red_reason_counts(view: DataFrame) -> DataFrame:
    """Main friction reasons among red tasks, with counts."""
    return (
        view.where((F.col("risk_flag") == "red") & F.col("main_reason").isNotNull())
        .groupBy("main_reason")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "main_reason")
    )


def occupation_summary(roi: DataFrame) -> DataFrame:
    """Per occupation over complete tasks: count, median, mean and max ROI, automate-now count."""
    done = roi.where(F.col("is_complete") & F.col("occupation").isNotNull())
    stats = done.groupBy("occupation").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.avg("roi_index").alias("mean_roi"),
        F.max("roi_index").alias("max_roi"),
        F.count_if(F.col("strategy_zone") == "automate_now").alias("n_automate_now"),
    )
    medians = exact_quantiles(done.select("occupation", "roi_index"), "roi_index", [0.5], ["occupation"]).select(
        "occupation", F.col("value").alias("median_roi")
    )
    return (
        stats.join(medians, "occupation", "left")
        .select("occupation", "n_tasks", "median_roi", "mean_roi", "max_roi", "n_automate_now")
        .orderBy(F.col("median_roi").desc_nulls_last(), F.col("max_roi").desc_nulls_last(), "occupation")
    )


def _field(c: str, fmt: str | None = None, missing: str = "not available") -> Column:
    v = F.when(F.col(c).isNotNull(), F.format_string(fmt, F.col(c))) if fmt else F.col(c).cast("string")
    return F.coalesce(v, F.lit(missing))


ACTION_PLAN_TEMPLATE = (
    "Draft an automation action plan for the task below.\n"
    "Task: %s\n"
    "Occupation: %s\n"
    "ROI index (0-1): %s; strategy zone: %s; evidence: %s\n"
    "Friction score (0-100): %s; risk flag: %s; main source of resistance: %s\n"
    "Suggested AI agent: %s; human skills to strengthen: %s\n"
    "Answer in five sections: 1. goal of automating this task; 2. how the AI agent supports the workers; "
    "3. a phased roadmap; 4. human oversight and safeguards; 5. KPIs to track."
)


def action_plan_prompts(view: DataFrame) -> DataFrame:
    """One action-plan request per task, embedding its computed scores and labels."""
    prompt = F.format_string(
        ACTION_PLAN_TEMPLATE,
        _field("task"),
        _field("occupation"),
        _field("roi_index", "%.3f"),
        _field("strategy_zone"),
        _field("data_confidence"),
        _field("friction_score", "%.2f"),
        _field("risk_flag"),
        _field("main_reason"),
        _field("agent_role"),
        _field("human_skills"),
    )
    return view.select("task_id", prompt.alias("prompt"))


# dashboard refresh -----------------------------------------------------------------


@dataclass(frozen=True)
class Selection:
    """One portfolio filter selection; empty lists mean no filter on that field."""

    occupations: tuple[str, ...] = ()
    risks: tuple[str, ...] = ()
    wage_range: tuple[float, float] | None = None
    task_id: int | None = None


@dataclass(frozen=True)
class Dashboard:
    """Every figure of the portfolio dashboard for one selection (lazy DataFrames)."""

    filtered: DataFrame
    business: DataFrame
    workforce: DataFrame
    red_reasons: DataFrame
    quadrants: DataFrame
    ranked: DataFrame


def dashboard_refresh(view: DataFrame, selection: Selection = Selection()) -> Dashboard:
    """Filter the stored portfolio once and derive every dashboard figure from it.

    Scores are not recomputed; the quadrant medians follow the selection.
    """
    filtered = portfolio_filter(view, selection.occupations, selection.risks, selection.wage_range, selection.task_id)
    return Dashboard(
        filtered=filtered,
        business=business_kpis(filtered),
        workforce=workforce_kpis(filtered),
        red_reasons=red_reason_counts(filtered),
        quadrants=strategy_quadrant(filtered),
        ranked=ranked_detail(filtered),
    )


def dashboard_figures(d: Dashboard) -> DataFrame:
    """The dashboard's summary figures as one long table ``(figure, label, value)``.

    KPI rows, red-reason counts and quadrant counts, then the selected tasks: with
    their ROI index (``filtered_task``) and, for scored ones, their place by it (``ranked_task``).
    """

    def kpis(df: DataFrame, figure: str) -> DataFrame:
        cols = df.columns
        return df.select(
            F.inline(
                F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in cols])
            )
        ).select(F.lit(figure).alias("figure"), "label", "value")

    reasons = d.red_reasons.select(
        F.lit("red_reason").alias("figure"), F.col("main_reason").alias("label"), F.col("count").cast("double").alias("value")
    )
    quadrants = (
        d.quadrants.groupBy("quadrant")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("quadrant").alias("figure"), F.col("quadrant").alias("label"), F.col("n").cast("double").alias("value"))
    )
    task = F.col("task_id").cast("string").alias("label")
    filtered = d.filtered.select(F.lit("filtered_task").alias("figure"), task, F.col("roi_index").alias("value"))
    places = average_rank(d.ranked.select("task_id", (-F.col("roi_index")).alias("_by")).where("_by IS NOT NULL"), "_by", "value")
    ranked = places.select(F.lit("ranked_task").alias("figure"), task, "value")
    out = kpis(d.business, "business_kpi")
    for part in (kpis(d.workforce, "workforce_kpi"), reasons, quadrants, filtered, ranked):
        out = out.unionByName(part)
    return out
