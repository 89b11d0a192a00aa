"""Stored outputs: job reruns, batch logs, typed reads of CSV exports, and the cohort of tables without codes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taskpilot.operators import cohort, quarantine
from taskpilot.plans import jobs
from taskpilot.session import materialize, temporary_tables
from taskpilot.sources import csv as csv_io
from taskpilot.sources import stage_store
from taskpilot.sources.batch_log import BatchLog
from taskpilot.streaming.rollups import fold_sums, newest_rows

from .helpers import data_dir, normalise, spark_rows


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x long")


def test_outputs_are_replaced_as_one_set(spark, tmp_path):
    root = str(tmp_path)
    for i in range(3):  # well within one second of each other
        out = stage_store.OutputSet(spark, root, "job")
        out.store(numbers(spark, i), "a")
        out.store(numbers(spark, 10 + i), "b")
        out.publish()
    stopped = stage_store.OutputSet(spark, root, "job")  # a run that ended between its two tables
    stopped.store(numbers(spark, 99), "a")
    assert [stage_store.read_latest(spark, root, "job", t).first().x for t in ("a", "b")] == [2, 12]
    with pytest.raises(FileNotFoundError):
        stage_store.latest_set(spark, root, "other")


def test_preparation_job_can_run_again(spark, tmp_path):
    first = jobs.build_master_tables(spark, data_dir("sf0.001"), str(tmp_path))
    second = jobs.build_master_tables(spark, data_dir("sf0.001"), str(tmp_path))
    assert first != second
    latest = stage_store.latest_set(spark, str(tmp_path), "master_tables")
    assert [second.task_master, second.worker_level] == [f"{latest}/task_master", f"{latest}/worker_level"]
    was, now = (spark_rows(spark.read.parquet(o.task_master)) for o in (first, second))
    assert now and normalise(was) == normalise(now)


def test_batch_log_folds_and_adds_each_batch_once(spark, tmp_path):
    sums = BatchLog(spark, str(tmp_path / "sums"), fold_sums, fold_every=2)
    newest = BatchLog(spark, str(tmp_path / "newest"), newest_rows, fold_every=2)
    assert sums.is_empty()
    for batch in range(5):
        rows = spark.createDataFrame([(1, batch), (10 + batch, 1)], "task_id long, n long")
        for log in (sums, newest):
            log.append(batch, rows)
            log.append(batch, rows)  # the batch runs again after a failure
    others = {10 + b: 1 for b in range(5)}
    assert {r.task_id: r.n for r in sums.read().collect()} == others | {1: 10}
    assert {r.task_id: r.n for r in newest.read().collect()} == others | {1: 4}
    assert len(sums.rows().inputFiles()) < 10


def test_csv_values_are_read_strictly(spark, tmp_path):
    text = spark.createDataFrame([("3.0", "1.5"), ("", "")], "n string, x string")
    assert [tuple(r) for r in csv_io.cast_to_stage(text, "n long, x double").collect()] == [(3, 1.5), (None, None)]
    for n, x in (("3.7", "1"), ("three", "1"), ("3", "1,5")):
        bad = spark.createDataFrame([(n, x)], "n string, x string")
        with pytest.raises(Exception, match="can't be read as"):
            csv_io.cast_to_stage(bad, "n long, x double").collect()


def test_garbled_export_is_repaired(spark, tmp_path):
    # Made up for the test: UTF-8 text that was decoded as Windows-1252.
    garbled = "dur\u00e9e".encode().decode("cp1252")
    spark.createDataFrame([(1, "caf\u00e9".encode().decode("cp1252"))], f"task_id long, `{garbled}` string").write.csv(
        str(tmp_path / "t"), header=True
    )
    got = csv_io.read_stage_csv(spark, str(tmp_path / "t"), "task_id long, `dur\u00e9e` string", repair_text=True)
    assert [tuple(r) for r in got.collect()] == [(1, "caf\u00e9")]


def test_cohort_of_a_table_without_codes(spark):
    tasks = spark.createDataFrame([(1, "Web Developers"), (2, "Registered Nurses"), (3, None)], "task_id long, occupation string")
    assert [r.task_id for r in cohort.cohort_tasks(tasks).collect()] == [1]
    coded = tasks.withColumn("soc_code", F.lit("29-1141.00"))
    assert cohort.cohort_tasks(coded).isEmpty()


def test_quarantine_keeps_every_row_and_counts_problems(spark, tmp_path):
    folder = data_dir("odd")
    out = jobs.quarantine_ratings(spark, folder, str(tmp_path))
    failing = spark.read.parquet(out.quarantine)
    counts = {(r.source, r.problem): r.rows for r in spark.read.parquet(out.problem_counts).collect()}
    for source in ("expert_ratings", "worker_desires"):
        raw = spark.read.parquet(f"{folder}/{source}.parquet")
        stored = spark.read.parquet(getattr(out, source))
        passed = stored.where("NOT failed").select(*raw.columns)
        assert stored.select(*raw.columns).exceptAll(raw).isEmpty() and raw.count() == stored.count() == counts[source, "rows"]
        assert passed.count() == counts[source, "passed"]
        mine = failing.where(F.col("source") == source)
        assert mine.count() == counts[source, "rows"] - counts[source, "passed"]
        for problem in quarantine.PROBLEMS:
            assert mine.where(F.col("problems").contains(problem)).count() == counts[source, problem]


def test_garbled_columns_are_found_by_their_repaired_names(spark, tmp_path):
    """Columns in another order, and text that a careless reader would change."""
    kept = ["NA", "None", " a, \"b\" \\ c\n d ", None]
    garbled = "größe".encode().decode("cp1252")  # made up: read with the wrong encoding
    rows = spark.createDataFrame([(t, str(i)) for i, t in enumerate(kept)], f"`{garbled}` string, id string")
    path = csv_io.write_csv_bom(rows.coalesce(1), str(tmp_path / "t"))
    got = csv_io.read_garbled_csv(spark, path, {"id": "id", "größe": "size"})
    assert got.columns == ["id", "size"] and {r.id: r.size for r in got.collect()} == {str(i): t for i, t in enumerate(kept)}


def test_tasks_by_title(spark):
    tasks = spark.createDataFrame([(1, "Web Developers"), (2, " Web Developers"), (3, "web developers"), (4, None)], "task_id long, occupation string")
    titles = spark.createDataFrame([("Web Developers\t",), ("Web Developers",), (None,)], "title string")
    assert sorted(r.task_id for r in cohort.tasks_by_title(tasks, titles).collect()) == [1, 2]


def test_temporary_tables_go_and_lasting_ones_stay(spark):
    with temporary_tables(spark):
        with temporary_tables(spark):
            inner = materialize(spark.range(3), "inner").inputFiles()
            outer = materialize(spark.range(4), "outer", lasting=True)
        files = [f.removeprefix("file://") for f in (*inner, *outer.inputFiles())]
        assert [os.path.exists(f) for f in files] == [False] * len(inner) + [True] * len(outer.inputFiles())
        kept = materialize(outer, "kept", lasting=True)
    assert kept.count() == 4 and not any(os.path.exists(f) for f in files)
