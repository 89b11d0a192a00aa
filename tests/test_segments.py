"""Scores by sector and by release, and the fit of desire, against separate runs and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskpilot import settings as S
from taskpilot.operators import friction, raters, releases, roi, segments
from taskpilot.plans import queries as q
from taskpilot.plans.workbench import Workbench

from .helpers import data_dir, diff, normalise, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_sector_is_scored_as_if_alone(spark, folder):
    master = segments.with_sector(Workbench(spark, data_dir(folder)).full_master).cache()
    got = segments.sector_scores(master).cache()
    tasks = spark.read.parquet(f"{data_dir(folder)}/task_statements.parquet").count()
    assert got.count() == tasks == got.select("task_id").distinct().count()
    sizes = {r.sector: r["count"] for r in master.groupBy("sector").count().collect()}
    for sector in sorted(sizes, key=sizes.get)[:: max(1, len(sizes) // 3)]:
        alone = master.where(F.col("sector") == sector).drop("sector")
        scored = roi.roi_table(alone).select("task_id", "roi_index", "strategy_zone", "data_confidence")
        resisted = friction.friction_table(alone).select("task_id", "friction_score", "risk_flag", "main_reason")
        want = normalise(spark_rows(scored.join(resisted, "task_id", "left")))
        mine = normalise(spark_rows(got.where(F.col("sector") == sector).drop("sector", "occupation")))
        assert mine == want, diff(mine, want)


def test_release_without_later_rows_shows_no_change(spark):
    wb = Workbench(spark, data_dir("sf0.001"))
    report = releases.score_changes(wb.release_masters("2999-01-01 00:00:00"))
    assert report.where("zone_changed OR risk_changed OR NOT (roi_before <=> roi_after AND friction_before <=> friction_after)").isEmpty()
    assert report.count() == wb.cohort_tasks.count()


def least_squares(pdf):
    names = list(S.WORKER_RATINGS)
    full = pdf.dropna(subset=names)
    centred = full[names] - full.groupby("task_id")[names].transform("mean")
    x, y = centred[names[1:]].to_numpy(), centred[names[0]].to_numpy()
    weights, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    free = len(full) - full.task_id.nunique() - 9
    errors = np.sqrt(((y - x @ weights) ** 2).sum() / free * np.diag(np.linalg.inv(x.T @ x))) if rank == 9 and free > 0 else None
    return dict(zip(names[1:], weights)), errors, rank, len(full), full.task_id.nunique()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_desire_drivers_equal_numpy(spark, folder):
    answers = Workbench(spark, data_dir(folder)).cohort_worker
    weights, errors, rank, n, tasks = least_squares(answers.select("task_id", *S.WORKER_RATINGS).toPandas())
    got = q.desire_drivers(spark, data_dir(folder)).toPandas()
    assert rank == 9 and got.driver.tolist() == list(weights)
    assert np.allclose(got.coefficient, list(weights.values())) and np.allclose(got.std_error, errors)
    assert set(got.n_answers) == {n} and set(got.n_tasks) == {tasks}


def made_up_answers(spark, rows):
    return spark.createDataFrame(rows, "task_id long, " + ", ".join(f"{r} double" for r in S.WORKER_RATINGS))


def test_desire_drivers_without_a_unique_fit(spark):
    r = np.random.default_rng(2)
    rows = [[int(i % 4), *r.integers(1, 6, 10).astype(float).tolist()] for i in range(60)]
    for row in rows:
        row[3] = 6.0 - row[2]  # one rating follows from another
    for table, n in ((made_up_answers(spark, rows), 60), (made_up_answers(spark, []), 0)):
        got = raters.desire_drivers(table).collect()
        assert [(g.coefficient, g.std_error, g.n_answers) for g in got] == [(None, None, n)] * 9


def test_agreement_of_made_up_ratings(spark):
    """Full agreement gives 1, equal ratings everywhere and single ratings give no value."""
    rows = [(1, 2.0, 3.0, 1.0), (1, 2.0, 3.0, None), (2, 4.0, 3.0, 2.0), (2, 4.0, 3.0, None), (3, 5.0, 1.0, 3.0)]
    table = spark.createDataFrame(rows, "task_id long, a double, b double, c double")
    got = {r.measure: (r.n_tasks, r.n_ratings, r.alpha) for r in raters.rating_agreement(table, ["a", "b", "c"]).collect()}
    assert got == {"a": (2, 4, 1.0), "b": (2, 4, None), "c": (0, 0, None)}
