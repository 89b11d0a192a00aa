"""Streaming upkeep: restarts, late rows and repeats across batches give the batch result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskpilot import schemas
from taskpilot import settings as S
from taskpilot.operators import cleaning, cohort, friction, master, rollups
from taskpilot.streaming import friction as fr
from taskpilot.streaming import rollups as st

from .helpers import normalise, spark_rows


def answer(task_id, user, response, day, desire, flag=True):
    """A made-up worker answer row with the raw worker_desires layout."""
    row = {f.name: None for f in schemas.struct(schemas.WORKER_DESIRES).fields}
    row.update(
        task_id=task_id, occupation="Web Developers", user_id=user, date="2024/1/2", desire=desire, time=3.0,
        auto_repetitive=flag, response_id=response, received_at=dt.datetime(2024, 1, 1) + dt.timedelta(days=day),
    )
    return tuple(row[f.name] for f in schemas.struct(schemas.WORKER_DESIRES).fields)


@pytest.fixture()
def tasks(spark):
    return cleaning.clean_tasks(
        spark.createDataFrame(
            [(1, "15-1254.00", "Web Developers", "Build pages"), (2, "15-1254.00", "Web Developers", "Fix bugs"),
             (3, "29-1141.00", "Registered Nurses", "Care")],
            "task_id long, soc_code string, occupation string, task string",
        ).select(
            *[F.col(c) if c in ("task_id", "soc_code", "occupation", "task") else F.lit(None).cast(t).alias(c)
              for c, t in [(f.name, f.dataType) for f in schemas.struct(schemas.TASK_STATEMENTS).fields]]
        )
    )


def test_worker_rollup_stream_survives_restart(spark, tasks, tmp_path):
    schema = schemas.struct(schemas.WORKER_DESIRES)
    first = [answer(1, "u1", "R_1", 0, 4.0), answer(1, "u2", "R_2", 1, 2.0, None), answer(2, "u1", "R_3", 1, 5.0)]
    # Second delivery: a copy of R_1 with a padded user id, an exact copy of R_3 and a late answer.
    second = [answer(1, "u1\t", "R_1", 0, 4.0), answer(2, "u1", "R_3", 1, 5.0), answer(2, "u3", "R_4", -90, 1.0, False)]
    # Two answers of one worker without submission ids are two answers.
    second += [answer(2, "u4", None, 2, 3.0, None), answer(2, "u4", None, 3, 2.0, None)]
    src = tmp_path / "answers"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(src / "a"))
    paths = st.StreamPaths(str(tmp_path / "state"), str(tmp_path / "checkpoint"))

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(str(src))
        st.run_worker_rollup_stream(spark, stream, tasks, paths).awaitTermination()

    run()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(src / "b"))
    # What an attempt at the next batch leaves when it dies while writing.
    dead = tmp_path / "state" / "worker_sums" / "epoch-000000000000" / "batch-000000000001-dead"
    dead.mkdir()
    (dead / "part-00000.parquet").write_bytes(b"PAR1 made up: half a file")
    run()  # restart on the same checkpoint: only the new file is read
    run()  # a run with nothing new changes nothing

    allrows = spark.createDataFrame(first + second, schema)
    clean = cleaning.clean_worker_responses(allrows)
    titles = cohort.cohort_titles(cohort.cohort_tasks(tasks))
    want = rollups.worker_rollup(cohort.in_cohort(clean, titles))
    got = st.stored_worker_rollup(spark, paths.state_root).select(*want.columns)
    assert normalise(spark_rows(got)) == normalise(spark_rows(want))
    n = {r.task_id: r.n_workers for r in got.collect()}
    assert n == {1: 2, 2: 4}
    share = {r.task_id: r.share_auto_repetitive for r in got.collect()}
    assert share[1] == 1.0 and share[2] == 0.5


def test_partial_sums_add_up(spark):
    a = spark.createDataFrame([(1, 2.0, 1), (2, None, 1)], "task_id long, s_x double, n long")
    b = spark.createDataFrame([(1, 3.0, 2), (3, 1.0, 1)], "task_id long, s_x double, n long")
    got = {r.task_id: (r.s_x, r.n) for r in st.fold_sums(a.unionByName(b)).collect()}
    assert got == {1: (5.0, 3), 2: (0.0, 1), 3: (1.0, 1)}
    assert set(S.REASON_FLAGS) <= {c[len("share_"):] for c in st.worker_rollup_from_sums(
        st.partial_sums(spark.createDataFrame([answer(1, "u", "R", 0, 1.0)], schemas.struct(schemas.WORKER_DESIRES)),
                        S.WORKER_RATINGS, S.REASON_FLAGS)).columns if c.startswith("share_")}


def rating(task_id, user, day, capacity):
    """A made-up expert rating with the raw expert_ratings layout."""
    row = {f.name: None for f in schemas.struct(schemas.EXPERT_RATINGS).fields}
    received = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    row.update(task_id=task_id, occupation="Web Developers", user_id=user, date="2024/1/2", capacity=capacity, received_at=received)
    return tuple(row.values())


def test_friction_stream_follows_bounds_and_survives_restarts(spark, tmp_path):
    """After every delivery the stored scores are those of all rows so far."""
    layout = schemas.struct(schemas.TASK_STATEMENTS)
    rows = [{"task_id": i, "soc_code": "15-1254.00", "occupation": "Web Developers", "task": f"Task {i}"} for i in range(1, 31)]
    tasks = cleaning.clean_tasks(spark.createDataFrame([tuple(r.get(f.name) for f in layout.fields) for r in rows], layout))
    schema = {"expert": schemas.struct(schemas.EXPERT_RATINGS), "worker": schemas.struct(schemas.WORKER_DESIRES)}
    deliveries = [
        ([rating(i, "e1", 0, 1.0 + i % 4) for i in range(1, 25)], [answer(i, "u1", f"R_{i}", 0, 2.0 + i % 3) for i in range(1, 21)]),
        # one task only, within the bounds
        ([], [answer(3, "u2", "R_a", 1, 3.0)]),
        # a copy, a late answer that widens the gap's bounds, and the first answer about another task
        ([rating(4, "e1\t", 0, 1.0), rating(7, "e2", 2, 5.0)], [answer(7, "u3", "R_b", -90, 1.0), answer(24, "u4", "R_c", 2, 5.0)]),
        # nothing new for the cohort
        ([], [answer(3, "u2", "R_a", 1, 3.0)]),
    ]
    paths = st.StreamPaths(str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    so_far = {"expert": [], "worker": []}
    for n, delivery in enumerate(deliveries):
        streams = {}
        for kind, new in zip(("expert", "worker"), delivery, strict=True):
            so_far[kind] += new
            spark.createDataFrame(new, schema[kind]).coalesce(1).write.parquet(str(tmp_path / kind / str(n)))
            streams[kind] = spark.readStream.schema(schema[kind]).option("recursiveFileLookup", True).parquet(str(tmp_path / kind))
        fr.run_friction_refresh_stream(spark, streams["expert"], streams["worker"], tasks, paths).awaitTermination()
        expert = cleaning.clean_expert_ratings(spark.createDataFrame(so_far["expert"], schema["expert"]))
        worker = cleaning.clean_worker_responses(spark.createDataFrame(so_far["worker"], schema["worker"]))
        whole = master.task_master(tasks, rollups.expert_rollup(expert), rollups.worker_rollup(worker))
        want = normalise(spark_rows(friction.friction_table(whole)))
        assert normalise(spark_rows(fr.stored_friction(spark, paths.state_root))) == want

    # A batch that died before its last tables were complete is done again from what it stored.
    last = max(int(p.name.split("-")[1]) for p in (tmp_path / "state" / "friction_limits").glob("*/batch-*"))
    for log in ("friction_limits", "friction_counts", "friction_scores"):
        for done in (tmp_path / "state" / log).glob(f"*/batch-{last:012d}-*/_SUCCESS"):
            done.unlink()
    fr.refresh_friction(spark, paths.state_root, last, spark.createDataFrame([(3,)], "task_id long"))
    assert normalise(spark_rows(fr.stored_friction(spark, paths.state_root))) == want


def test_a_batch_for_one_task_opens_one_bucket(spark, tmp_path):
    log = st.expert_log(spark, str(tmp_path))
    for batch_id, ids in enumerate([range(200), range(5), [7]]):
        rows = spark.createDataFrame([rating(i, "e", 0, 3.0) for i in ids], schemas.struct(schemas.EXPERT_RATINGS))
        log.append(batch_id, st.partial_sums(rows, S.EXPERT_RATINGS))
    touched = log.touched(spark.createDataFrame([(7,)], "task_id long"))
    opened = log.rows(touched).inputFiles()
    assert len(touched) == 1 and len(opened) >= 2 and all(f"_bucket={touched[0]}/" in f for f in opened)
    assert {r.task_id: r.n for r in log.read(touched).collect()}[7] == 2
    assert log.read().count() == 200


def test_a_batch_about_most_tasks_stores_the_master_whole(spark, tasks, tmp_path):
    """Readers then open that batch only; a later batch about few tasks adds its rows to it."""
    tasks = tasks.union(tasks.where("task_id = 1"))  # a repeated row still gives one master row
    more = [tasks.where("task_id = 2").withColumn("task_id", F.lit(i).cast("long")) for i in range(4, 12)]
    for rows in more:
        tasks = tasks.union(rows)
    schema = {"expert": schemas.struct(schemas.EXPERT_RATINGS), "worker": schemas.struct(schemas.WORKER_DESIRES)}
    deliveries = [range(1, 3), range(4, 12), [1]]
    paths = st.StreamPaths(str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    log, opened = st.master_log(spark, paths.state_root), []
    for n, ids in enumerate(deliveries):
        new = {"expert": [rating(i, "e", n, 3.0) for i in ids], "worker": [answer(i, "u", f"R_{n}_{i}", n, 2.0) for i in ids]}
        streams = []
        for kind, rows in new.items():
            spark.createDataFrame(rows, schema[kind]).coalesce(1).write.parquet(str(tmp_path / kind / str(n)))
            streams.append(spark.readStream.schema(schema[kind]).option("recursiveFileLookup", True).parquet(str(tmp_path / kind)))
        st.run_master_refresh_stream(spark, *streams, tasks, paths).awaitTermination()
        opened.append({f.split("/batch-")[1][:12] for f in log.read().inputFiles()})
    assert [len(o) for o in opened] == [1, 1, 2] and opened[0] != opened[1] and opened[1] < opened[2]
    found = {r.task_id: (r.n_experts, r.n_workers) for r in st.stored_master(spark, paths.state_root).collect()}
    assert log.read().count() == len(found) == 10
    assert found == {1: (2, 2), **{i: (1, 1) for i in (2, *range(4, 12))}}


def test_worker_stream_joins_stored_titles(spark, tasks, tmp_path, monkeypatch):
    """The size of the stored titles, not that of all tasks, decides how answers are joined."""
    seen = []
    monkeypatch.setattr(st, "clean_worker_stream", lambda answers, titles: seen.append(titles))
    with pytest.raises(AttributeError):  # there is no stream to start
        st.run_worker_rollup_stream(spark, None, tasks, st.StreamPaths(str(tmp_path / "s"), str(tmp_path / "c")))
    files = seen[0].inputFiles()
    assert files and all("stream-titles" in f for f in files)
