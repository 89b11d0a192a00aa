"""ROI index: how worthwhile automating each cohort task is.

The index is a relative priority, not a financial return::

    market_scale         = average rank of the occupation's ln(1 + wage x employment)
                           among occupations / number of ranked occupations
    frequency_intensity  = clip((frequency - 1) / 6, 0, 1)
    importance_intensity = clip((importance - 1) / 4, 0, 1)
    time_share           = clip(0.10 + 0.90 x (worker_time - 1) / 4, 0.10, 1)
    task_exposure        = 0.50 x time_share + 0.25 x frequency_intensity
                           + 0.25 x importance_intensity
    automation_potential = clip((expert_capacity - 1) / 4, 0, 1)
    economic_potential   = market_scale x task_exposure x automation_potential
    roi_index            = min-max of economic_potential over complete tasks

Only complete tasks (all inputs present and in range) are scored; the
others keep NULL scores and the ``insufficient_data`` labels.  The three
statistics (occupation ranks, min/max, zone quantiles) are each a small
aggregate joined back to the tasks, never a collect.

With ``groups``, the names of columns such as a sector or a release, every
group is scored as a table of its own, all in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.numeric import clip, nan_to_null
from ..functions.ranking import approx_quantiles, average_rank, exact_quantiles, quantile_row, with_statistics
from ..sources.tables import require_columns

ROI_TABLE_COLUMNS = (
    "task_id",
    "soc_code",
    "occupation",
    "task",
    "wage",
    "employment",
    "frequency",
    "importance",
    "expert_capacity",
    "n_experts",
    "n_workers",
    "time_cost_score",
    "time_share",
    "market_scale",
    "frequency_intensity",
    "importance_intensity",
    "task_exposure",
    "automation_potential",
    "economic_potential",
    "roi_index",
    "is_complete",
    "data_confidence",
    "strategy_zone",
)


def complete_condition() -> Column:
    c = {n: nan_to_null(F.col(n)) for n in S.ROI_REQUIRED_COLUMNS}
    cond = (
        (c["wage"] > 0)
        & (c["employment"] > 0)
        & c["frequency"].between(1, 7)
        & c["importance"].between(1, 5)
        & c["expert_capacity"].between(1, 5)
        & c["worker_time"].between(1, 5)
    )
    return F.coalesce(cond, F.lit(False))


def complete_case_flag(master: DataFrame) -> DataFrame:
    """Add ``is_complete``: every ROI input present and in range (NULL or NaN gives false).

    Raises ``MissingColumnsError`` before any job runs when an input column is absent.
    """
    require_columns(master, S.ROI_REQUIRED_COLUMNS, "task master")
    return master.withColumn("is_complete", complete_condition())


def market_scale(flagged: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``market_scale`` for complete tasks.

    Each occupation's market size is ``ln(1 + wage x employment)`` of its
    complete task with the smallest task id; occupations are ranked by it
    (ties share their average rank) and the rank is divided by the number of
    ranked occupations, whatever each occupation's task count.
    """
    size = F.log1p(F.col("wage") * F.col("employment"))
    occupations = (
        flagged.where(F.col("is_complete") & F.col("occupation").isNotNull())
        .groupBy(*groups, "occupation")
        .agg(F.min_by(size, F.col("task_id")).alias("_market_size"))
    )
    ranked = average_rank(occupations, "_market_size", "_market_rank", "_market_scale", groups).select(
        *groups, "occupation", "_market_scale"
    )
    return (
        flagged.join(ranked, [*groups, "occupation"], "left")
        .withColumn("market_scale", F.when(F.col("is_complete"), F.col("_market_scale")))
        .drop("_market_scale")
    )


def anchor_scale(flagged: DataFrame) -> DataFrame:
    """Rescale ratings by the questionnaire's end points (never the sample's) for complete tasks."""
    done = F.col("is_complete")
    return flagged.withColumns(
        {
            "frequency_intensity": F.when(done, clip((F.col("frequency") - 1) / 6, 0.0, 1.0)),
            "importance_intensity": F.when(done, clip((F.col("importance") - 1) / 4, 0.0, 1.0)),
            "time_share": F.when(done, clip(F.lit(0.10) + F.lit(0.90) * ((F.col("worker_time") - 1) / 4), 0.10, 1.0)),
            "automation_potential": F.when(done, clip((F.col("expert_capacity") - 1) / 4, 0.0, 1.0)),
        }
    )


def exposure(weights: Sequence[float]) -> Column:
    """Weighted task exposure from time share, frequency and importance intensities."""
    wt, wf, wi = weights
    return (
        F.lit(wt) * F.col("time_share")
        + F.lit(wf) * F.col("frequency_intensity")
        + F.lit(wi) * F.col("importance_intensity")
    )


def economic_potential(scaled: DataFrame, weights: Sequence[float] = S.EXPOSURE_WEIGHTS) -> DataFrame:
    """Add ``task_exposure`` and ``economic_potential``; any NULL factor gives NULL."""
    return scaled.withColumn("task_exposure", exposure(weights)).withColumn(
        "economic_potential", F.col("market_scale") * F.col("task_exposure") * F.col("automation_potential")
    )


def minmax_scale(
    df: DataFrame,
    value: str,
    out: str,
    valid: Column | None = None,
    constant: float = 1.0,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Min-max normalise ``value`` over rows where ``valid`` holds, within each of ``groups``.

    Rows outside ``valid`` or with a NULL value get NULL.  When the valid
    values are all equal they get ``constant``.  The min and max come from one
    aggregate.
    """
    ok = F.col(value).isNotNull() if valid is None else (valid & F.col(value).isNotNull())
    stats = df.where(ok).groupBy(*groups).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    v, lo, hi = F.col(value), F.col("_lo"), F.col("_hi")
    scaled = F.when(ok, F.when(hi == lo, F.lit(constant)).otherwise((v - lo) / (hi - lo)))
    return with_statistics(df, stats, groups).withColumn(out, scaled).drop("_lo", "_hi")


def roi_index(potential: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``roi_index``: economic potential min-max scaled over complete tasks."""
    return minmax_scale(potential, "economic_potential", "roi_index", valid=F.col("is_complete"), groups=groups)


def zone_thresholds(scored: DataFrame, qs: Sequence[float] = S.ZONE_QUANTILES, groups: Sequence[str] = ()) -> DataFrame:
    """The exact ROI quantiles ``_q_lo`` and ``_q_hi`` that split the zones: one row, or one for each of ``groups``."""
    return quantile_row(scored, "roi_index", qs, ["_q_lo", "_q_hi"], groups)


def zone_of(roi: Column, q_lo: Column, q_hi: Column) -> Column:
    """Strategy zone with inclusive lower bounds; NULL ROI is ``insufficient_data``."""
    return (
        F.when(roi.isNull(), F.lit(S.INSUFFICIENT))
        .when(roi >= q_hi, F.lit("automate_now"))
        .when(roi >= q_lo, F.lit("consider"))
        .otherwise(F.lit("monitor"))
    )


def strategy_zone(scored: DataFrame, thresholds: DataFrame | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``strategy_zone`` from the 0.40 and 0.75 ROI quantiles (or given ``_q_lo``/``_q_hi``)."""
    t = zone_thresholds(scored, groups=groups) if thresholds is None else thresholds
    return (
        with_statistics(scored, t, groups)
        .withColumn("strategy_zone", zone_of(F.col("roi_index"), F.col("_q_lo"), F.col("_q_hi")))
        .drop("_q_lo", "_q_hi")
    )


def strategy_zone_fixed(scored: DataFrame, medium: float = 0.40, high: float = 0.75) -> DataFrame:
    """Add ``strategy_zone`` using literal cut-offs instead of quantiles."""
    return scored.withColumn("strategy_zone", zone_of(F.col("roi_index"), F.lit(medium), F.lit(high)))


def evidence_confidence(flagged: DataFrame) -> DataFrame:
    """Add ``data_confidence``: insufficient_data, high (enough raters) or medium."""
    high = (F.col("n_experts") >= S.HIGH_CONFIDENCE_MIN_EXPERTS) & (F.col("n_workers") >= S.HIGH_CONFIDENCE_MIN_WORKERS)
    return flagged.withColumn(
        "data_confidence",
        F.when(~F.col("is_complete"), F.lit(S.INSUFFICIENT)).when(high, F.lit("high")).otherwise(F.lit("medium")),
    )


def roi_scores(master: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Master rows with every ROI factor and the ROI index (no labels yet)."""
    flagged = complete_case_flag(master)
    return roi_index(economic_potential(anchor_scale(market_scale(flagged, groups))), groups)


def label_roi_scores(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups`` and the ROI table columns from ``roi_scores`` output: adds zone and evidence labels."""
    labelled = evidence_confidence(strategy_zone(scores, groups=groups))
    return labelled.withColumn("time_cost_score", F.col("worker_time")).select(*groups, *ROI_TABLE_COLUMNS)


def roi_table(master: DataFrame) -> DataFrame:
    """Every cohort task with its ROI factors, index, zone and evidence label.

    Incomplete tasks are kept with NULL scores.  Unordered; use
    ``order_by_roi`` for the intended listing order.
    """
    return label_roi_scores(roi_scores(master))


def order_by_roi(df: DataFrame) -> DataFrame:
    """ROI index descending with NULLs last, then task id."""
    return df.orderBy(F.col("roi_index").desc_nulls_last(), F.col("task_id"))


def roi_average_rank(roi: DataFrame) -> DataFrame:
    """Ascending average rank of the ROI index and its fraction of ranked tasks."""
    return average_rank(roi.select("task_id", "roi_index"), "roi_index", "roi_rank", "roi_pct").select(
        "task_id", "roi_rank", "roi_pct"
    )


def roi_quantiles(roi: DataFrame, qs: Sequence[float] = S.ZONE_QUANTILES) -> DataFrame:
    """Exact quantiles of the ROI index as rows ``(measure, q, value)``."""
    return exact_quantiles(roi.select("roi_index"), "roi_index", qs).select(
        F.lit("roi_index").alias("measure"), "q", "value"
    )


def approx_roi_quantiles(roi: DataFrame, qs: Sequence[float] = S.ZONE_QUANTILES) -> DataFrame:
    """Approximate ROI cut-off quantiles as rows ``(measure, q, value)``."""
    return approx_quantiles(roi.select("roi_index"), "roi_index", qs).select(
        F.lit("roi_index").alias("measure"), "q", "value"
    )
