"""Friction score: how much the workers doing a task resist automating it.

On tasks rated by both experts and workers::

    gap_raw        = expert_capacity - worker_desire           (sign kept)
    agency_raw     = mean of the non-NULL shares of the control, empathy
                     and ethical agency reasons
    components     = minmax(max(gap_raw, 0)), 1 - minmax(worker_job_security),
                     minmax(worker_enjoyment), minmax(agency_raw)
    friction_score = round(100 x sum(weight x component), 2)   (NULL adds 0)
    main_reason    = label of the largest weighted component (earliest on ties)
    risk_flag      = red when the score is at or above the 0.75 quantile

Job security is read as "how safe the job feels", so it is inverted; pass
``invert_security=False`` for a questionnaire that asks about worry.

With ``groups``, the names of columns such as a sector or a release, every
group is scored as a table of its own, all in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.numeric import round_half_even
from ..functions.ranking import approx_quantiles, exact_quantiles, quantile_row, with_statistics

FRICTION_TABLE_COLUMNS = (
    "task_id",
    "occupation",
    "task",
    "expert_capacity",
    "worker_desire",
    "gap_raw",
    "worker_job_security",
    "worker_enjoyment",
    "agency_raw",
    "friction_score",
    "risk_flag",
    "main_reason",
    "n_experts",
    "n_workers",
)


def scoreable_filter(master: DataFrame) -> DataFrame:
    """Tasks rated by both experts and workers: the friction population."""
    return master.where(F.col("has_expert_rating") & F.col("has_worker_rating"))


def row_mean(cols: Sequence[Column]) -> Column:
    """Mean of the non-NULL values of ``cols``; NULL when all are NULL."""
    total = None
    count = None
    for c in cols:
        v = F.coalesce(c, F.lit(0.0))
        k = F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = v if total is None else total + v
        count = k if count is None else count + k
    return F.when(count > 0, total / count)


# What each component is scaled from.
COMPONENT_SOURCES = {
    "gap": "_gap_pos",
    "security": "worker_job_security",
    "enjoyment": "worker_enjoyment",
    "agency": "agency_raw",
}
BOUNDS = (*[f"_lo_{k}" for k in COMPONENT_SOURCES], *[f"_hi_{k}" for k in COMPONENT_SOURCES])


def raw_components(scoreable: DataFrame) -> DataFrame:
    """Add ``gap_raw``, ``agency_raw`` and ``_gap_pos``, the gap without its sign."""
    shares = [F.col(f"share_agency_{r}") for r in S.AGENCY_RESISTANCE_REASONS]
    return scoreable.withColumns(
        {"gap_raw": F.col("expert_capacity") - F.col("worker_desire"), "agency_raw": row_mean(shares)}
    ).withColumn("_gap_pos", F.when(F.col("gap_raw").isNotNull(), F.greatest(F.col("gap_raw"), F.lit(0.0))))


def component_bounds(raw: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The smallest and largest non-NULL value behind each component, as ``BOUNDS``."""
    return raw.groupBy(*groups).agg(
        *[F.min(c).alias(f"_lo_{k}") for k, c in COMPONENT_SOURCES.items()],
        *[F.max(c).alias(f"_hi_{k}") for k, c in COMPONENT_SOURCES.items()],
    )


def scale_components(bounded: DataFrame, invert_security: bool = True, equal_within: float = 0.0) -> DataFrame:
    """The four components of raw rows that have ``BOUNDS`` beside them.

    Values no further apart than ``equal_within`` count as all equal.
    """

    def mm(k: str) -> Column:
        lo, hi, v = F.col(f"_lo_{k}"), F.col(f"_hi_{k}"), F.col(COMPONENT_SOURCES[k])
        return F.when(lo.isNull() | hi.isNull() | (hi - lo <= F.lit(equal_within)), F.lit(0.5)).otherwise((v - lo) / (hi - lo))

    security = (F.lit(1.0) - mm("security")) if invert_security else mm("security")
    return bounded.withColumns(
        {
            "gap_component": mm("gap"),
            "security_component": security,
            "enjoyment_component": mm("enjoyment"),
            "agency_component": mm("agency"),
        }
    ).drop("_gap_pos", *BOUNDS)


def friction_components(scoreable: DataFrame, invert_security: bool = True, groups: Sequence[str] = ()) -> DataFrame:
    """Add the raw and the four normalised resistance components.

    Min-max scaling uses the population's non-NULL min and max (one
    aggregate for all four); a column whose values are all equal or all NULL
    gives 0.5 on every row, NULL rows included.
    """
    raw = raw_components(scoreable)
    return scale_components(with_statistics(raw, component_bounds(raw, groups), groups), invert_security)


def weighted_sum(weights: Sequence[float], skip_null: bool) -> Column:
    """Sum of ``weight x component`` in component order.

    With ``skip_null`` a NULL component adds 0; otherwise it makes the sum NULL.
    """
    total = None
    for w, name in zip(weights, S.FRICTION_COMPONENTS, strict=True):
        term = F.lit(float(w)) * F.col(name)
        if skip_null:
            term = F.coalesce(term, F.lit(0.0))
        total = term if total is None else total + term
    return total


def main_reason(weights: Sequence[float] = S.FRICTION_WEIGHTS) -> Column:
    """Label of the largest non-NULL weighted component; the earliest wins ties."""
    candidates = [
        F.when(
            F.col(name).isNotNull(),
            F.struct((F.lit(float(w)) * F.col(name)).alias("v"), F.lit(-i).alias("order"), F.lit(label).alias("label")),
        )
        for i, (w, name, label) in enumerate(zip(weights, S.FRICTION_COMPONENTS, S.FRICTION_REASONS, strict=True))
    ]
    return F.array_max(F.array(*candidates)).getField("label")


def red_threshold(scored: DataFrame, q: float = S.RED_FLAG_QUANTILE, groups: Sequence[str] = ()) -> DataFrame:
    """``_red_q``, the exact quantile of the rounded friction scores: one row, or one for each of ``groups``."""
    return quantile_row(scored, "friction_score", [q], ["_red_q"], groups)


def weigh_components(components: DataFrame, weights: Sequence[float] = S.FRICTION_WEIGHTS) -> DataFrame:
    """Add ``friction_score`` (0-100, 2 decimals, halves to even) and ``main_reason``."""
    return components.withColumns(
        {
            "friction_score": round_half_even(weighted_sum(weights, skip_null=True) * F.lit(100.0), 2),
            "main_reason": main_reason(weights),
        }
    )


def flag_scores(scored: DataFrame) -> DataFrame:
    """Add ``risk_flag`` to scores that have the cut-off ``_red_q`` beside them."""
    flag = F.when(F.col("friction_score") >= F.col("_red_q"), "red").otherwise("green")
    return scored.withColumn("risk_flag", flag).drop("_red_q")


def friction_score(
    components: DataFrame, weights: Sequence[float] = S.FRICTION_WEIGHTS, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``friction_score``, ``main_reason`` and ``risk_flag``."""
    scored = weigh_components(components, weights)
    return flag_scores(with_statistics(scored, red_threshold(scored, groups=groups), groups))


def friction_scores(master: DataFrame, invert_security: bool = True, groups: Sequence[str] = ()) -> DataFrame:
    """Scoreable master rows with components, score, reason and flag."""
    return friction_score(friction_components(scoreable_filter(master), invert_security, groups), groups=groups)


def friction_table(master: DataFrame) -> DataFrame:
    """One scored row per scoreable task (unordered; see ``order_by_friction``)."""
    return friction_scores(master).select(*FRICTION_TABLE_COLUMNS)


def order_by_friction(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("friction_score").desc_nulls_last(), F.col("task_id"))


def friction_quantiles(friction: DataFrame, q: float = S.RED_FLAG_QUANTILE) -> DataFrame:
    return exact_quantiles(friction.select("friction_score"), "friction_score", [q]).select(
        F.lit("friction_score").alias("measure"), "q", "value"
    )


def friction_by_group(
    friction: DataFrame, answers: DataFrame, dimensions: Sequence[str] = S.FRICTION_GROUP_DIMENSIONS
) -> DataFrame:
    """Friction per worker group, weighting tasks by their answers.

    For each dimension separately and each non-NULL value: the mean score
    over answer rows, the percent of red rows (1 decimal) and the row count.
    Answers are first counted per (task, dimension, value) -- partial
    aggregation shrinks a task with many answers to a few rows -- and only
    those counts are joined to the task-level scores.
    """
    stacked = answers.select(
        "task_id",
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
        ).alias("_g"),
    ).select("task_id", "_g.dimension", "_g.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("task_id", "dimension", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    scored = counts.join(friction.select("task_id", "friction_score", "risk_flag"), "task_id")
    red = F.when(F.col("risk_flag") == "red", F.col("_n")).otherwise(F.lit(0))
    return scored.groupBy("dimension", "value").agg(
        (F.sum(F.col("friction_score") * F.col("_n")) / F.sum("_n")).alias("mean_score"),
        round_half_even(F.sum(red) / F.sum("_n") * F.lit(100.0), 1).alias("pct_red"),
        F.sum("_n").cast("bigint").alias("responses"),
    )


def approx_friction_quantiles(friction: DataFrame, q: float = S.RED_FLAG_QUANTILE) -> DataFrame:
    """Approximate red-flag cut-off as a row ``(measure, q, value)``."""
    return approx_quantiles(friction.select("friction_score"), "friction_score", [q]).select(
        F.lit("friction_score").alias("measure"), "q", "value"
    )
