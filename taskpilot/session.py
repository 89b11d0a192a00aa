"""Spark session settings and the shared folder for stage outputs.

Jobs write stage tables, sinks and streaming checkpoints under the folder
the cluster names in ``spark.checkpoint.dir``; it must be shared storage
that every executor and the driver can reach.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keys of submissions seen by a stream are kept on disk, not in the executors' memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None, app_name: str = "taskpilot", conf: dict | None = None, driver_memory: str = "8g"
) -> SparkSession:
    """A session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name).config("spark.driver.memory", driver_memory)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local session (tests, a laptop), a fresh
    folder is made and registered; on a cluster the setting is required,
    because a machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="taskpilot-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not created)."""
    return os.path.join(checkpoint_root(spark), "outputs", f"{label}-{uuid.uuid4().hex[:12]}")


# The tables that each open ``temporary_tables`` block of this thread has to remove.
_BLOCKS = threading.local()


def materialize(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet stage table in the shared folder and read it back.

    This cuts the lineage: later plans start from the stored table instead of
    repeating the whole computation, and a lost executor costs at most the
    tasks of the stage it was running.  A ``lasting`` table outlives the
    ``temporary_tables`` block it is written in.
    """
    path = new_output_dir(df.sparkSession, label)
    blocks = getattr(_BLOCKS, "open", [])
    if lasting:
        blocks = blocks[:-1]
    if blocks:
        blocks[-1].append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside this block when it ends, all but ``lasting`` ones.

    What is used after the block must not be planned over a removed table, so store it as a lasting one.
    """
    if not hasattr(_BLOCKS, "open"):
        _BLOCKS.open = []
    _BLOCKS.open.append([])
    try:
        yield
    finally:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for written in _BLOCKS.open.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written)
            path.getFileSystem(conf).delete(path, True)


# Stage tables already stored in this session, by (application, stage key).
_STORED_STAGES: dict[tuple[str, tuple], str] = {}


def input_fingerprint(spark: SparkSession, paths) -> tuple:
    """Path, size and modification time of every file under ``paths`` (file metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((p, None, None))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def materialize_once(df: DataFrame, label: str, key: tuple) -> DataFrame:
    """``materialize`` unless this session already stored the stage for ``key``.

    ``key`` must identify the stage and its inputs (for example the stage
    name and ``input_fingerprint`` of the raw tables), so that a changed
    input is stored afresh while repeated queries over the same inputs
    start from the stored table, as later jobs of a pipeline do.
    """
    spark = df.sparkSession
    reg_key = (spark.sparkContext.applicationId, key)
    path = _STORED_STAGES.get(reg_key)
    if path is not None:
        return spark.read.parquet(path)
    path = new_output_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    _STORED_STAGES[reg_key] = path
    return spark.read.parquet(path)
