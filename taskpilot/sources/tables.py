"""Read the four raw survey tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs; raised before any Spark job runs."""


def require_columns(df: DataFrame, required, table: str = "table") -> None:
    """Raise ``MissingColumnsError`` when ``df`` lacks any of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``<folder>/<name>.parquet``) with its declared types.

    Columns are selected and cast by name, so extra columns in the file are
    ignored and a missing one fails at once.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    declared = schemas.struct(schemas.RAW_TABLES[name])
    require_columns(df, declared.fieldNames(), name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass(frozen=True)
class RawTables:
    """The four raw survey tables."""

    task_statements: DataFrame
    expert_ratings: DataFrame
    worker_desires: DataFrame
    worker_metadata: DataFrame


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(**{name: read_table(spark, folder, name) for name in schemas.RAW_TABLES})
