"""Cleaning of the four raw survey tables.

Each cleaner is one projection of column expressions; the rating cleaners
then drop rows repeated in every cleaned column, and the profile cleaner
keeps one submission per worker.  Nothing is imputed: a missing number
stays NULL and is flagged where the scores need it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.numeric import is_missing, nan_to_null
from ..functions.text import list_literal_text, null_sentinel, postal_code, strip_ws

MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{4}$"
YEAR_MONTH_DAY = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"


def parse_month_year(c: Column) -> Column:
    """``M/yyyy`` or ``MM/yyyy`` as the first day of that month; anything else NULL."""
    return F.when(c.rlike(MONTH_YEAR), F.try_to_date(c, "M/yyyy"))


def parse_year_month_day(c: Column) -> Column:
    """``yyyy/M/d`` with one- or two-digit month and day; anything else NULL."""
    return F.when(c.rlike(YEAR_MONTH_DAY), F.try_to_date(c, "yyyy/M/d"))


def clean_tasks(tasks: DataFrame) -> DataFrame:
    """Typed task rows: trimmed text, parsed month, NaN as NULL, joined skill lists.

    One row per input row; missing wage and employment are flagged, not imputed.
    """
    c = F.col
    return tasks.select(
        c("task_id").cast("bigint").alias("task_id"),
        strip_ws(c("soc_code")).alias("soc_code"),
        strip_ws(c("occupation")).alias("occupation"),
        strip_ws(c("task")).alias("task"),
        strip_ws(c("task_type")).alias("task_type"),
        parse_month_year(c("date")).alias("date"),
        *[nan_to_null(c(n)).alias(n) for n in ("category", "relevance", "frequency", "importance", "wage", "employment")],
        list_literal_text(c("skills")).alias("skills"),
        list_literal_text(c("skill_ids")).alias("skill_ids"),
        is_missing(c("wage")).alias("wage_missing"),
        is_missing(c("employment")).alias("employment_missing"),
    )


def _clean_rating_ids(df: DataFrame) -> list[Column]:
    c = F.col
    return [
        c("task_id").cast("bigint").alias("task_id"),
        strip_ws(c("occupation")).alias("occupation"),
        strip_ws(c("user_id")).alias("user_id"),
        parse_year_month_day(c("date")).alias("date"),
    ]


def clean_expert_ratings(expert: DataFrame, dedup: bool = True) -> DataFrame:
    """Cleaned expert ratings; rows equal in every cleaned column are kept once.

    Repeats that differed only by white space after the user id collapse here.
    Two ratings of a task by one expert at different times both stay.
    """
    out = expert.select(
        *_clean_rating_ids(expert),
        *[nan_to_null(F.col(r)).alias(r) for r in S.EXPERT_RATINGS],
        F.col("received_at"),
    )
    return out.dropDuplicates() if dedup else out


def clean_worker_responses(desires: DataFrame, dedup: bool = True) -> DataFrame:
    """Cleaned worker answers; rows equal in every cleaned column are kept once.

    Ratings turn NaN into NULL, a missing reason flag stays NULL (never true),
    and blank or ``FALSE`` free-text reasons become NULL.
    """
    c = F.col
    out = desires.select(
        *_clean_rating_ids(desires),
        *[nan_to_null(c(r)).alias(r) for r in S.WORKER_RATINGS],
        *[c(f).cast("boolean").alias(f) for f in S.REASON_FLAGS],
        *[null_sentinel(c(r)).alias(r) for r in S.OTHER_REASON_COLUMNS],
        strip_ws(c("self_expertise")).alias("self_expertise"),
        c("response_id"),
        c("received_at"),
    )
    return out.dropDuplicates() if dedup else out


def row_digests(columns: Sequence[str]) -> dict[str, Column]:
    """Two 64-bit hashes that tell rows apart by all ``columns``."""
    # The hashes pass over NULLs, so where these stand is hashed too.
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return {"_digest_1": F.xxhash64(*values), "_digest_2": F.xxhash64(F.lit(1), *values)}


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is smallest in ``order``.

    Ties on ``order`` are broken by the remaining columns, so the choice is
    deterministic.  This is a grouped ``min`` of a struct: it aggregates
    partially before the shuffle, so a key holding a large share of the rows
    never reaches one task whole.
    """
    rest = [n for n in df.columns if n not in keys and n not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_first.{n}").alias(n) for n in [*order, *rest]]).select(
        *df.columns
    )


def clean_worker_profiles(metadata: DataFrame) -> DataFrame:
    """Cleaned worker profiles, one per trimmed user id (the earliest submission).

    Postal codes are normalised and missing usage-by-type answers become
    ``Not Applicable``; other answers are copied unchanged.
    """
    c = F.col
    cols = []
    for n in metadata.columns:
        if n in ("user_id", "occupation"):
            cols.append(strip_ws(c(n)).alias(n))
        elif n == "zip_code":
            cols.append(postal_code(c(n)).alias(n))
        elif n in S.LLM_USAGE_COLUMNS:
            cols.append(F.coalesce(c(n), F.lit(S.LLM_USAGE_FILL)).alias(n))
        else:
            cols.append(c(n))
    return first_per_key(metadata.select(cols), ["user_id"], ["submitted_at"])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows (NULL equals NULL, NaN equals NaN, text compared exactly)."""
    return df.dropDuplicates()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key, first meaning smallest in ``order``."""
    return first_per_key(df, keys, order)


def normalize_list_columns(df: DataFrame, columns: Sequence[str] = ("skills", "skill_ids")) -> DataFrame:
    """Rewrite list-literal columns as ``'; '``-joined text."""
    return df.withColumns({n: list_literal_text(F.col(n)) for n in columns})


def null_sentinel_text(df: DataFrame, columns: Sequence[str] = S.OTHER_REASON_COLUMNS) -> DataFrame:
    """Trim free-text columns and turn blank or ``FALSE`` values into NULL."""
    return df.withColumns({n: null_sentinel(F.col(n)) for n in columns})


def normalize_postal_codes(df: DataFrame, column: str = "zip_code", out: str = "zip_clean") -> DataFrame:
    """Add ``out`` holding the normalised postal code of ``column``."""
    return df.withColumn(out, postal_code(F.col(column)))
