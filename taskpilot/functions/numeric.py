"""Numeric expressions with the missing-value rules of the scoring model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that every comparison treats it as missing."""
    return F.when(~F.isnan(c), c)


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL (``greatest`` alone would not)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def round_half_even(c: Column, digits: int) -> Column:
    """Round by scaling and rounding half to even, as NumPy's ``round`` does."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def is_missing(c: Column) -> Column:
    """True for NULL and NaN."""
    return c.isNull() | F.isnan(c)
