"""Steps whose inputs all grow with the survey hold no table whole in one place."""

from __future__ import annotations

from pyspark.sql import functions as F

from taskpilot.functions import text
from taskpilot.operators import adjustment, cohort, quarantine
from taskpilot.session import materialize
from taskpilot.sources import csv as csv_io


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_titles_are_compared_without_a_broadcast(spark, capsys):
    tasks = spark.createDataFrame([(1, "Clerk "), (2, None), (3, "Nurse")], "task_id long, occupation string")
    seen = spark.createDataFrame([(1, "\tClerk"), (1, "clerk"), (2, "Cook"), (9, "Cook")], "task_id long, occupation string")
    # Small enough to be broadcast, as large tables are when their files are well compressed.
    found = cohort.label_consistency(tasks.coalesce(1).limit(3), {"seen": seen.limit(4)})
    assert sorted(tuple(r) for r in found.collect()) == [("seen", 1, "Clerk", "clerk"), ("seen", 2, None, "Cook")]
    assert "SortMergeJoin" in plan(found, capsys) and "Broadcast" not in plan(found, capsys)


def test_ratings_are_joined_with_missing_keys_only(spark):
    """What the rows are joined with grows with what is wrong in them, not with all tasks and workers."""
    layout = "task_id long, user_id string, date string, desire double"
    rows = [(i % 50, f"w{i % 40}\t", "2024/1/2", 3.0) for i in range(200)]  # made up
    odd = [(99, "w1", "2024/1/2", 3.0), (None, "w1", "2024/1/2", 3.0), (1, "nobody", "2024/1/2", 3.0), (1, None, "2024/1/2", None)]
    workers = spark.createDataFrame([(f"w{i}",) for i in range(40)], "user_id string")
    checked = quarantine.check_ratings(spark.createDataFrame(rows + odd, layout), spark.range(50).toDF("task_id"), ["desire"], workers)
    failing = {(r.task_id, r.user_id): r.problems for r in checked.where("problems != ''").collect()}
    assert failing == {(99, "w1"): "unknown_task", (None, "w1"): "unknown_task", (1, "nobody"): "unknown_worker", (1, None): "unknown_worker"}
    stored = [f for f in checked.inputFiles() if "unknown-keys" in f]
    assert stored and sum(spark.read.parquet(f).count() for f in stored) == 2


def test_exports_are_many_files_however_few_tasks_write_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "RECORDS_PER_FILE", 10)
    rows = spark.range(25).selectExpr("id", "concat('two\\nlines ', id) AS text").coalesce(1)
    path = csv_io.write_csv_bom(rows, str(tmp_path / "t"))
    assert len(list((tmp_path / "t").glob("part-*.csv"))) == 3
    assert sorted(csv_io.read_csv_typed(spark, path, rows.schema).collect()) == sorted(rows.collect())


def test_steps_of_the_rater_correction_send_no_names(spark, monkeypatch):
    """Each step shuffles the stored ratings: one narrow row for a task and rater, whatever the number of measures."""
    stored = {}

    def keep(df, label, lasting=False):
        stored[label] = materialize(df, label, lasting)
        return stored[label]

    monkeypatch.setattr(adjustment, "materialize", keep)
    rows = [(m, t, f"u{u}", float(t + u)) for m in ("a", "b", "c") for t in range(3) for u in range(4)]
    adjustment.adjusted_levels(spark.createDataFrame(rows, "measure string, task_id long, user_id string, rating double")).collect()
    assert stored["rating-cells"].count() == 12
    assert not [c for c, kind in stored["rating-cells"].dtypes if kind == "string"]


def test_plain_text_is_not_tried_for_repair(spark, monkeypatch):
    monkeypatch.setattr(text, "_repair_once", lambda c: F.raise_error(F.concat(F.lit("tried: "), c)).cast("string"))
    rows = spark.createDataFrame([("plain",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(text.repair_mojibake(rows.t)).collect()] == ["plain", "", None]
