"""Check incoming rating rows before they are prepared.

Preparation turns unreadable values into NULL and leaves out what it can't
match.  These checks name such rows, so that they can be set aside and mended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.numeric import nan_to_null
from ..functions.text import strip_ws
from ..session import materialize
from .cleaning import parse_year_month_day

PROBLEMS = ("unknown_task", "unknown_worker", "unreadable_date", "off_scale")
LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0


def _unknown(df: DataFrame, keys: DataFrame, key: Column, name: str) -> DataFrame:
    """Add ``name``: whether ``key`` is NULL or not in the one column of ``keys``.

    Only distinct keys are shuffled to find those that are missing.  They are stored, so that the join with
    the rows is planned by their number, and wide rows stay where they are if few are missing.
    """
    asked = df.select(key.alias("_missing")).where(F.col("_missing").isNotNull()).distinct()
    known = keys.toDF("_known").hint("merge")
    missing = materialize(asked.join(known, F.col("_missing") == F.col("_known"), "left_anti"), "unknown-keys")
    joined = df.withColumn("_key", key).join(missing, F.col("_key") == F.col("_missing"), "left")
    return joined.select(*df.columns, (F.col("_key").isNull() | F.col("_missing").isNotNull()).alias(name))


def check_ratings(
    rows: DataFrame, tasks: DataFrame, ratings: Sequence[str], workers: DataFrame | None = None
) -> DataFrame:
    """Raw rating rows with ``problems``: the names of ``PROBLEMS`` that apply, joined with ', '.

    The task must be among ``tasks``, the worker (if ``workers`` are given, with trimmed ids) among these, the
    date must be readable and no rating may lie outside the scale.  A missing rating is no problem.
    """
    marked = _unknown(rows, tasks.select("task_id"), F.col("task_id"), "_no_task")
    if workers is not None:
        marked = _unknown(marked, workers.select("user_id"), strip_ws(F.col("user_id")), "_no_worker")
    off = [~nan_to_null(F.col(r)).between(LOWEST_RATING, HIGHEST_RATING) for r in ratings]
    applies = {
        "unknown_task": F.col("_no_task"),
        "unknown_worker": F.col("_no_worker") if workers is not None else F.lit(False),
        "unreadable_date": parse_year_month_day(F.col("date")).isNull(),
        "off_scale": F.exists(F.array(*off), lambda c: F.coalesce(c, F.lit(False))),
    }
    names = F.concat_ws(", ", *[F.when(applies[p], F.lit(p)) for p in PROBLEMS])
    return marked.select(*rows.columns, names.alias("problems"))


def problem_counts() -> list[Column]:
    """Aggregates of ``check_ratings`` output: all rows, rows without a problem, and rows with each problem."""
    each = [F.count_if(F.array_contains(F.split("problems", ", "), p)).alias(p) for p in PROBLEMS]
    return [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("problems") == "").alias("passed"), *each]
