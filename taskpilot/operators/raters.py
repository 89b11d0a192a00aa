"""How raters answer: whether they agree, and what goes with wanting a task automated.

Both analyses compare ratings of the same task.  Counts, means, variances and
covariances are gathered per task, so partial results of a task with very many
answers are merged before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import settings as S

# Below this smallest eigenvalue of their correlations, ratings count as linearly dependent.
DEPENDENT = 1e-10


def rating_agreement(ratings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Krippendorff's alpha of interval data for each measure, with tasks as units.

    Returns ``(measure, n_tasks, n_ratings, alpha)``.  A task counts for a measure if it has two ratings of
    it.  Alpha is 1 less the ratio of the mean variance within tasks to the variance of all these ratings:
    1 if raters agree on every task, about 0 if they agree no more than raters of different tasks.  It is
    NULL if there are no such tasks or their ratings are all equal.
    """
    n, mean, var, lo, hi = (F.col(c) for c in ("n", "mean", "var", "lo", "hi"))
    by_task = ratings.groupBy("task_id").agg(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.count(m).alias("n"),
                F.avg(m).alias("mean"),
                F.var_samp(m).alias("var"),
                F.min(m).alias("lo"),
                F.max(m).alias("hi"),
            ).alias(m)
            for m in measures
        ]
    )
    units = by_task.select(F.inline(F.array(*measures))).where(n >= 2)
    total = F.sum(n)
    # All ratings vary by what they vary within tasks and by what the tasks' means do.
    spread = F.sum((n - 1) * var) + F.sum(n * mean * mean) - F.sum(n * mean) * F.sum(n * mean) / total
    alpha = F.lit(1.0) - (F.sum(n * var) / total) / (spread / (total - 1))
    found = units.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_tasks"), total.alias("n_ratings"), F.when(F.min(lo) < F.max(hi), alpha).alias("alpha")
    )
    every = ratings.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_tasks", "n_ratings")]
    return every.join(found, "measure", "left").select("measure", *counts, "alpha")


def rater_agreement(expert: DataFrame, worker: DataFrame) -> DataFrame:
    """``rating_agreement`` of the experts' and the workers' ratings, told apart by ``source``."""
    parts = {"expert_ratings": (expert, S.EXPERT_RATINGS), "worker_desires": (worker, S.WORKER_RATINGS)}
    tables = [rating_agreement(*p).select(F.lit(source).alias("source"), "*") for source, p in parts.items()]
    return tables[0].unionByName(tables[1])


def _fit(drivers: Sequence[str]):
    """A function that solves the normal equations held by one row of summed cross products."""
    k = len(drivers)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                products = np.zeros((k + 1, k + 1))
                for i, j in combinations_with_replacement(range(k + 1), 2):
                    products[i, j] = products[j, i] = getattr(row, f"p_{i}_{j}")
                inner, target = products[1:, 1:], products[1:, 0]
                weights = errors = np.full(k, np.nan)
                scale = np.sqrt(np.diag(inner))
                if (scale > 0).all() and np.linalg.eigvalsh(inner / np.outer(scale, scale))[0] > DEPENDENT:
                    weights = np.linalg.solve(inner, target)
                    free = row.n_answers - row.n_tasks - k
                    if free > 0:
                        left = max(products[0, 0] - weights @ target, 0.0)
                        errors = np.sqrt(left / free * np.diag(np.linalg.inv(inner)))
                counts = {"n_answers": int(row.n_answers), "n_tasks": int(row.n_tasks)}
                yield pd.DataFrame({"driver": drivers, "coefficient": weights, "std_error": errors, **counts})

    return fit


def desire_drivers(answers: DataFrame, wish: str = "desire", ratings: Sequence[str] = S.WORKER_RATINGS) -> DataFrame:
    """How much each other rating goes with ``wish`` among workers who answered about the same task.

    Least squares on what ratings differ from their task's mean, over answers with all ratings.  The
    table is reduced to the cross products of the ratings, 55 sums for ten, and one small task
    solves them.  Coefficients are NULL if ratings depend on each other, and errors also
    if there are too few answers.
    """
    drivers = [r for r in ratings if r != wish]
    names = [wish, *drivers]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    by_task = (
        answers.dropna(subset=names)
        .groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("n"), *[F.covar_pop(names[i], names[j]).alias(f"p_{i}_{j}") for i, j in pairs])
    )
    sums = by_task.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_answers"),
        F.count(F.lit(1)).alias("n_tasks"),
        *[F.coalesce(F.sum(F.col("n") * F.col(f"p_{i}_{j}")), F.lit(0.0)).alias(f"p_{i}_{j}") for i, j in pairs],
    )
    schema = "driver string, coefficient double, std_error double, n_answers long, n_tasks long"
    fitted = sums.mapInPandas(_fit(drivers), schema)
    return fitted.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("coefficient", "std_error")})
