"""Versioned outputs of jobs in the shared output folder.

A job never rewrites a stored table in place.  Each run writes all its tables
into one new folder ``<root>/<job>/v=<time>-<id>`` and marks it complete at the
end; a reader takes the newest complete one.  So a rerun replaces all tables of a
job at once for every later reader, a run that fails leaves the earlier set
readable, and nothing is deleted (how long old sets stay is up to the storage's
own policy).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if it does not exist."""
    fs, base, _ = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()) if fs.exists(base) else []


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders in ``path`` that were written to the end, in order of their names."""
    fs, _, jvm = _fs(spark, path)
    found = [f"{path.rstrip('/')}/{n}" for n in folder_names(spark, path)]
    return [p for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, _DONE))]


class OutputSet:
    """The tables of one run of ``job``; readers see them together, once ``publish`` is called."""

    def __init__(self, spark: SparkSession, root: str, job: str):
        now = time.time_ns()
        stamp = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}.{now % 10**9:09d}"
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{job}/v={stamp}-{uuid.uuid4().hex[:12]}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        df.write.mode("errorifexists").parquet(self.path(table))
        return self.spark.read.parquet(self.path(table))

    def publish(self) -> None:
        fs, done, _ = _fs(self.spark, f"{self.folder}/{_DONE}")
        fs.create(done).close()


def latest_set(spark: SparkSession, root: str, job: str) -> str:
    """The folder of the newest complete output set of ``job``."""
    base = f"{root.rstrip('/')}/{job}"
    for name in reversed(folder_names(spark, base)):
        fs, done, _ = _fs(spark, f"{base}/{name}/{_DONE}")
        if fs.exists(done):
            return f"{base}/{name}"
    raise FileNotFoundError(f"no complete outputs of {job} under {root}")


def read_latest(spark: SparkSession, root: str, job: str, table: str) -> DataFrame:
    """A Parquet table of the newest complete output set of ``job``."""
    return spark.read.parquet(f"{latest_set(spark, root, job)}/{table}")
