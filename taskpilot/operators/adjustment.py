"""Task ratings corrected for people who rate everything high or low.

Every rating is taken as its task's level plus its rater's offset.  Both are
fitted by least squares with a penalty on offsets, so that a person with few
ratings is corrected little.  With the levels written in terms of the offsets,
one equation for each rater is left, and conjugate gradients solve these: each
step sends the raters' values to the tasks and back, as two grouped sums.

The steps end when the remaining error is proven to be below ``PRECISION``: the
penalty is a lower bound on how strongly an error in the offsets shows in the equations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.ranking import quantile_row, with_statistics
from ..session import materialize
from . import friction

PENALTY = 5.0
PRECISION = 1e-8
MAX_STEPS = 1000

# The corrected column of each task rating, by the measure it is the mean of.
MASTER_COLUMNS = {
    "capacity": "expert_capacity",
    "desire": "worker_desire",
    "job_security": "worker_job_security",
    "enjoyment": "worker_enjoyment",
}


def long_ratings(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``(measure, task_id, user_id, rating)`` of the non-NULL ratings."""
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("rating")) for m in measures])
    return rows.select("task_id", "user_id", F.inline(entries)).where(F.col("rating").isNotNull())


def _pull_of_tasks(cells: DataFrame, state: DataFrame, each: range) -> DataFrame:
    """``rater`` and ``pulled_<i>``: for each rater, the sum over their ratings of the task's mean of ``step_<i>``."""
    sent = cells.join(state.select("rater", *[f"step_{i}" for i in each]), "rater")
    means = sent.groupBy("task_id").agg(*[_mean(F.col(f"n_{i}") * F.col(f"step_{i}"), i) for i in each])
    back = cells.join(means, "task_id")
    return back.groupBy("rater").agg(*[F.sum(F.col(f"n_{i}") * F.col(f"mean_{i}")).alias(f"pulled_{i}") for i in each])


def _mean(total: Column, i: int) -> Column:
    """The mean of what ``total`` adds up over the ratings of measure ``i``; 0 without ratings."""
    return F.coalesce(F.try_divide(F.sum(total), F.sum(f"n_{i}")), F.lit(0.0)).alias(f"mean_{i}")


def _sums(rows: DataFrame, each: range, factors: Callable[[int], Column]) -> list[float]:
    """One sum for each measure, on the driver."""
    return [v or 0.0 for v in rows.agg(*[F.sum(factors(i)) for i in each]).first()]


def adjusted_levels(
    ratings: DataFrame, penalty: float = PENALTY, precision: float = PRECISION, measures: Sequence[str] | None = None
) -> DataFrame:
    """``(measure, task_id, level)`` from ``long_ratings``, each measure on its own.

    Levels and offsets minimise the sum of ``(rating - level - offset)^2`` plus ``penalty`` times the sum
    of the squared offsets.  Every level is within ``precision`` of the one solution, rounding aside.  Repeated ratings each count.

    The steps send one narrow row for each task and rater, with the counts of all ``measures`` (by default
    those found in ``ratings``) and a number for the rater.
    """
    if measures is None:
        measures = sorted(r.measure for r in ratings.select("measure").distinct().collect())
    if not measures:
        return ratings.select("measure", "task_id", F.col("rating").alias("level"))
    each = range(len(measures))
    own = [F.col("measure") == m for m in measures]
    pairs = ratings.groupBy("task_id", "user_id").agg(
        *[F.count_if(own[i]).alias(f"n_{i}") for i in each],
        *[F.coalesce(F.sum(F.when(own[i], F.col("rating"))), F.lit(0.0)).alias(f"total_{i}") for i in each],
    )
    pairs = materialize(pairs, "rating-pairs")
    means = pairs.groupBy("task_id").agg(*[_mean(F.col(f"total_{i}"), i) for i in each])
    # how far each rater's ratings lie above the tasks' means
    raters = pairs.join(means, "task_id").where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[(F.sum(f"n_{i}") + F.lit(penalty)).alias(f"weight_{i}") for i in each],
        *[F.sum(F.col(f"total_{i}") - F.col(f"n_{i}") * F.col(f"mean_{i}")).alias(f"residual_{i}") for i in each],
    )
    start = {f"step_{i}": F.col(f"residual_{i}") / F.col(f"weight_{i}") for i in each}
    start |= {f"offset_{i}": F.lit(0.0) for i in each}
    numbered = materialize(raters.withColumns(start).withColumn("rater", F.monotonically_increasing_id()), "raters")
    cells = materialize(pairs.join(numbered.select("user_id", "rater"), "user_id").drop("user_id"), "rating-cells")
    state = numbered.drop("user_id")

    def error(i: int) -> Column:
        return F.col(f"residual_{i}") * F.col(f"residual_{i}")

    def fit(i: int) -> Column:
        return error(i) / F.col(f"weight_{i}")

    errors, fits = _sums(state, each, error), _sums(state, each, fit)
    for _ in range(MAX_STEPS):
        if all(e**0.5 <= precision * penalty for e in errors):
            break
        moved = state.join(_pull_of_tasks(cells, state, each), "rater")
        image = {f"image_{i}": F.col(f"weight_{i}") * F.col(f"step_{i}") - F.col(f"pulled_{i}") for i in each}
        moved = materialize(moved.withColumns(image).drop(*[f"pulled_{i}" for i in each]), "rater-steps")
        curves = _sums(moved, each, lambda i: F.col(f"step_{i}") * F.col(f"image_{i}"))
        # a measure that is solved already stays as it is
        length = [F.lit(f / c if c > 0 else 0.0) for f, c in zip(fits, curves, strict=True)]
        moved = moved.withColumns(
            {f"offset_{i}": F.col(f"offset_{i}") + length[i] * F.col(f"step_{i}") for i in each}
            | {f"residual_{i}": F.col(f"residual_{i}") - length[i] * F.col(f"image_{i}") for i in each}
        )
        before, errors, fits = fits, _sums(moved, each, error), _sums(moved, each, fit)
        turn = [F.lit(now / f if f > 0 else 0.0) for now, f in zip(fits, before, strict=True)]
        step = {f"step_{i}": F.col(f"residual_{i}") / F.col(f"weight_{i}") + turn[i] * F.col(f"step_{i}") for i in each}
        state = materialize(moved.withColumns(step).drop(*[f"image_{i}" for i in each]), "rater-offsets")
    else:
        raise RuntimeError(f"rater offsets are not exact after {MAX_STEPS} steps")
    fitted = cells.join(state.select("rater", *[f"offset_{i}" for i in each]), "rater").groupBy("task_id")
    levels = fitted.agg(
        *[F.sum(f"n_{i}").alias(f"count_{i}") for i in each],
        *[_mean(F.col(f"total_{i}") - F.col(f"n_{i}") * F.col(f"offset_{i}"), i) for i in each],
    )
    rows = [F.struct(F.lit(m).alias("measure"), F.col(f"count_{i}").alias("_n"), F.col(f"mean_{i}").alias("level")) for i, m in enumerate(measures)]
    return levels.select("task_id", F.inline(F.array(*rows))).where(F.col("_n") > 0).select("measure", "task_id", "level")


def rater_adjusted_scores(master: DataFrame, expert: DataFrame, worker: DataFrame, friction_table: DataFrame) -> DataFrame:
    """Corrected ratings of every task of ``friction_table``, and the resistance scored from them.

    ``expert`` and ``worker`` are the cleaned ratings behind ``master``.  The corrected score is not rounded.  A
    task without ratings of a measure has NULL there, which adds nothing to its score.
    """
    worker_measures = [m for m in MASTER_COLUMNS if m != "capacity"]
    ratings = long_ratings(expert, ["capacity"]).unionByName(long_ratings(worker, worker_measures))
    levels = adjusted_levels(ratings, measures=list(MASTER_COLUMNS)).groupBy("task_id")
    levels = levels.agg(*[F.max(F.when(F.col("measure") == m, F.col("level"))).alias(c) for m, c in MASTER_COLUMNS.items()])
    shares = [f"share_agency_{r}" for r in S.AGENCY_RESISTANCE_REASONS]
    tasks = friction.scoreable_filter(master).select("task_id", *shares).join(levels, "task_id", "left")
    raw = friction.raw_components(materialize(tasks, "adjusted-ratings"))
    bounded = with_statistics(raw, friction.component_bounds(raw))
    components = friction.scale_components(bounded, equal_within=1e-6)
    score = friction.weighted_sum(S.FRICTION_WEIGHTS, skip_null=True) * F.lit(100.0)
    scored = materialize(components.withColumn("friction_adjusted", score), "adjusted-friction")
    cut = quantile_row(scored, "friction_adjusted", [S.RED_FLAG_QUANTILE], ["_red_q"])
    flag = F.when(F.col("friction_adjusted") >= F.col("_red_q"), "red").otherwise("green")
    return (
        with_statistics(scored, cut)
        .join(friction_table.select("task_id", "friction_score", "risk_flag"), "task_id")
        .select(
            "task_id",
            *[F.col(c).alias(f"{m}_adjusted") for m, c in MASTER_COLUMNS.items()],
            "friction_score",
            "friction_adjusted",
            "risk_flag",
            flag.alias("risk_adjusted"),
        )
    )
