"""Correlation, regression and test statistics as distributed aggregates."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .ranking import rank_columns


def pearson(x: str, y: str) -> Column:
    """Pearson correlation aggregate; NULL (not an error) when either side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def spearman(df: DataFrame, x: str, y: str, groups: Sequence[str] = ()) -> DataFrame:
    """Spearman correlation of ``x`` and ``y`` per group.

    Rows where either side is NULL are left out; ranks are average ranks of
    the remaining rows.  Returns ``(*groups, rho, n)``.
    """
    g = list(groups)
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*g, x, y)
    ranked = rank_columns(both, [x, y], g)
    return ranked.groupBy(*g).agg(pearson(f"{x}_rank", f"{y}_rank").alias("rho"), F.count(F.lit(1)).alias("n"))


# Points and weights of Gauss-Legendre quadrature on [-1, 1].
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(96)


def correlation_p_value(rho: float | None, n: int | None) -> float | None:
    """Two-sided p-value of a correlation of ``n`` unrelated pairs.

    Without a relation, the angle whose sine is the correlation has a density in proportion
    to ``cos(angle) ** (n - 3)``.  The p-value is the part of it beyond the given angle.
    """
    if rho is None or n is None or (isinstance(rho, float) and math.isnan(rho)) or n < 3:
        return None
    power = n - 3
    start = math.asin(min(abs(rho), 1.0))
    # further out, the density is below exp(-40) of what it is at the start
    half = (min(math.pi / 2, start + 9.0 / math.sqrt(power + 1)) - start) / 2
    log_total = math.log(math.pi) / 2 + math.lgamma((power + 1) / 2) - math.lgamma(power / 2 + 1) - math.log(2)
    density = np.exp(power * np.log(np.cos(start + half * (1 + _POINTS))) - log_total) if half > 0 else 0.0
    return min(1.0, float(np.sum(_WEIGHTS * density) * half))


@F.pandas_udf(DoubleType())
def correlation_p_value_udf(rho: pd.Series, n: pd.Series) -> pd.Series:
    """Vectorised ``correlation_p_value`` for the few rows of an aggregated result."""
    return pd.Series(
        [correlation_p_value(None if pd.isna(r) else float(r), None if pd.isna(k) else int(k)) for r, k in zip(rho, n)],
        dtype="float64",
    )


def least_squares(x: str, y: str) -> list[Column]:
    """Aggregates of a least-squares line of ``y`` on ``x``: slope, intercept, r2, n.

    A constant ``x`` gives NULL slope, intercept and r2; ``r2`` is the squared
    Pearson correlation.
    """
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(pair, F.col(x)), F.when(pair, F.col(y))
    slope = F.try_divide(F.covar_pop(xs, ys), F.var_pop(xs))
    intercept = F.avg(ys) - slope * F.avg(xs)
    r2 = F.try_divide(F.covar_pop(xs, ys) * F.covar_pop(xs, ys), F.var_pop(xs) * F.var_pop(ys))
    return [
        slope.alias("slope"),
        F.when(slope.isNotNull(), intercept).alias("intercept"),
        F.when(slope.isNotNull(), r2).alias("r2"),
        F.count(F.when(pair, F.lit(1))).alias("n"),
    ]
