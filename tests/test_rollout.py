"""Rollout waves, comment phrases and corrected ratings against plain Python and NumPy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from taskpilot import settings as S
from taskpilot.functions.text import repair_mojibake_name
from taskpilot.operators import adjustment, comments, waves
from taskpilot.plans import queries as q
from taskpilot.plans.workbench import Workbench

from .helpers import data_dir


def plain_waves(pairs):
    """Wave of each pair (worth, resistance), by comparing all pairs."""
    found = {}
    for worth, resistance in sorted(set(pairs), key=lambda p: (-p[0], p[1])):
        beaten_by = [w for (a, b), w in found.items() if a >= worth and b <= resistance]
        found[worth, resistance] = 1 + max(beaten_by, default=0)
    return found


@pytest.mark.parametrize("tile_pairs", [1_000_000, 40])
def test_waves_of_made_up_scores(spark, tile_pairs):
    r = np.random.default_rng(5)
    rows = [(i, float(a) / 40, float(b)) for i, (a, b) in enumerate(r.integers(0, 40, (400, 2)))]
    rows += [(1000, None, 3.0), (1001, 0.1234564, 7.0), (1002, 0.1234561, 7.0)]
    roi = spark.createDataFrame([r[:2] for r in rows], "task_id long, roi_index double")
    friction = spark.createDataFrame([(r[0], r[2]) for r in rows], "task_id long, friction_score double")
    got = {w.task_id: w.wave for w in waves.deployment_waves(roi, friction, tile_pairs).collect()}
    scored = {i: (round(a, 6), b) for i, a, b in rows if a is not None}
    want = plain_waves(scored.values())
    assert got == {i: want[p] for i, p in scored.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_waves_of_tasks(spark, folder):
    got = q.deployment_waves(spark, data_dir(folder)).collect()
    want = plain_waves([(round(w.roi_index, 6), w.friction_score) for w in got])
    assert got and all(w.wave == want[round(w.roi_index, 6), w.friction_score] for w in got)


def test_waves_without_tasks(spark):
    none = [spark.createDataFrame([], f"task_id long, {c} double") for c in ("roi_index", "friction_score")]
    assert waves.deployment_waves(*none).collect() == []


def plain_phrases(text):
    words = [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", repair_mojibake_name(text))]
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_comment_phrases_equal_plain_counts(spark, folder):
    wb = Workbench(spark, data_dir(folder))
    flags = {r.task_id: r.risk_flag for r in wb.friction_table.collect()}
    counts, totals = Counter(), Counter()
    for row in wb.cohort_worker.select("task_id", *S.OTHER_REASON_COLUMNS).collect():
        for field in S.OTHER_REASON_COLUMNS:
            if row[field] is not None and row.task_id in flags:
                totals[field, flags[row.task_id]] += 1
                counts.update((field, p, flags[row.task_id]) for p in plain_phrases(row[field]))
    got = {(r.field, r.phrase): r for r in q.comment_phrases(spark, data_dir(folder)).collect()}
    assert set(got) == {k[:2] for k in counts} and got
    for (field, phrase), r in got.items():
        red, green = counts[field, phrase, "red"], counts[field, phrase, "green"]
        odds = [math.log((n + 0.5) / (totals[field, f] - n + 0.5)) for n, f in ((red, "red"), (green, "green"))]
        assert (r.n_red, r.n_green) == (red, green) and math.isclose(r.log_odds, odds[0] - odds[1], abs_tol=1e-9)


def test_phrases_of_made_up_comments(spark):
    """Marks, digits and other scripts belong to words; punctuation, repeats and short texts do no harm."""
    texts = ["Too SLOW -- too slow!", "", "?!", "naïve été 42", "一 二", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] if r[0] is None else set(r[0]) for r in table.select(comments.phrases(table.text)).collect()]
    assert got == [t if t is None else plain_phrases(t) for t in texts]


def least_squares_levels(ratings, penalty):
    """Levels by one dense solve; ``ratings`` has the columns task_id, user_id and rating."""
    tasks, t = np.unique(ratings.task_id, return_inverse=True)
    users, u = np.unique(ratings.user_id, return_inverse=True)
    x = np.zeros((len(ratings) + len(users), len(tasks) + len(users)))
    x[np.arange(len(ratings)), t] = 1
    x[np.arange(len(ratings)), len(tasks) + u] = 1
    x[len(ratings) + np.arange(len(users)), len(tasks) + np.arange(len(users))] = penalty**0.5
    y = np.concatenate([ratings.rating, np.zeros(len(users))])
    return dict(zip(tasks.tolist(), np.linalg.lstsq(x, y, rcond=None)[0]))


def minmax(v):
    return (v - v.min()) / (v.max() - v.min()) if v.max() - v.min() > 1e-6 else v * 0 + 0.5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrected_scores_equal_numpy(spark, folder):
    wb = Workbench(spark, data_dir(folder))
    got = q.rater_adjusted_scores(spark, data_dir(folder)).toPandas().set_index("task_id").sort_index()
    table = wb.friction_table.toPandas().set_index("task_id").sort_index()
    assert got.index.equals(table.index) and (got.risk_flag == table.risk_flag).all()
    for measure in adjustment.MASTER_COLUMNS:
        rows = wb.cohort_expert if measure == "capacity" else wb.cohort_worker
        ratings = adjustment.long_ratings(rows, [measure]).toPandas()
        want = got.index.map(least_squares_levels(ratings, adjustment.PENALTY)).to_numpy(float)
        assert np.allclose(got[f"{measure}_adjusted"].to_numpy(float), want, atol=1e-6, rtol=0, equal_nan=True)
    gap = (got.capacity_adjusted - got.desire_adjusted).clip(lower=0)
    parts = [minmax(gap), 1 - minmax(got.job_security_adjusted), minmax(got.enjoyment_adjusted), minmax(table.agency_raw)]
    score = pd.concat(parts, axis=1).fillna(0).sum(axis=1) * 25
    assert np.allclose(got.friction_adjusted, score)
    red = got.friction_adjusted >= got.friction_adjusted.quantile(0.75)
    assert ((got.risk_adjusted == "red") == red).all()


def test_levels_of_made_up_ratings(spark):
    """A person who always adds one is corrected; equal ratings and single raters give plain levels."""
    rows = [("a", t, u, float(t + (u == "high"))) for t in range(4) for u in ("high", "x", "y") for _ in range(50)]
    rows += [("b", 1, "x", 3.0), ("b", 2, "y", 3.0), ("c", 1, "x", 2.0)]
    ratings = spark.createDataFrame(rows, "measure string, task_id long, user_id string, rating double")
    got = {(r.measure, r.task_id): r.level for r in adjustment.adjusted_levels(ratings).collect()}
    for measure in "abc":
        own = ratings.where(ratings.measure == measure).toPandas()
        want = least_squares_levels(own, adjustment.PENALTY)
        assert all(abs(got[measure, t] - v) < 1e-6 for t, v in want.items())
    assert len(got) == 7 and adjustment.adjusted_levels(ratings.limit(0)).collect() == []
