"""Queries without a SQL statement, checked against single-machine brute force on whole tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from taskpilot import settings as S
from taskpilot.functions.stats import correlation_p_value
from taskpilot.plans import queries as q

from .helpers import data_dir


def repair_py(text):
    if text is None:
        return None
    for _ in range(3):
        try:
            fixed = text.encode("cp1252").decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            return text
        if fixed == text:
            return text
        text = fixed
    return text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_text_encoding_matches_python_codecs(spark, folder):
    path = data_dir(folder)
    raw = pd.read_parquet(f"{path}/worker_desires.parquet", columns=["response_id", "user_id", *S.OTHER_REASON_COLUMNS])
    got = q.repair_text_encoding(spark, path).toPandas()
    for c in S.OTHER_REASON_COLUMNS:
        want = sorted(map(repr, raw[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else repair_py(v))))
        assert sorted(map(repr, got[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v))) == want


def test_pca_weights_match_numpy_svd(spark):
    path = data_dir("sf0.001")
    comps = q.friction_components(spark, path).toPandas().dropna()
    x = comps[list(S.FRICTION_COMPONENTS)].to_numpy()
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd == 0, 1.0, sd)
    _, s, vt = np.linalg.svd(z, full_matrices=False)
    pca = q.pca_weights(spark, path).toPandas().set_index("scheme").loc["pca"]
    assert np.allclose(pca[["w_gap", "w_security", "w_enjoyment", "w_agency"]].to_numpy(float), vt[0] ** 2 / np.sum(vt[0] ** 2))
    assert pca["explained"] == pytest.approx(s[0] ** 2 / np.sum(s**2))


def test_scheme_agreement_matches_pandas(spark):
    path = data_dir("sf0.01")
    scores = q.scheme_scores(spark, path).toPandas().pivot(index="task_id", columns="scheme", values="score")
    got = q.scheme_agreement(spark, path).toPandas()
    for row in got.itertuples():
        pair = scores[[row.scheme_a, row.scheme_b]].dropna()
        rho = pair[row.scheme_a].rank().corr(pair[row.scheme_b].rank())
        assert row.rho == pytest.approx(round(rho, 4))
        p = correlation_p_value(rho, len(pair))
        assert row.p_value == pytest.approx(round(p, 6))


def test_top_k_per_scheme_matches_pandas(spark):
    path = data_dir("sf0.01")
    scores = q.scheme_scores(spark, path).toPandas()
    occ = q.scoreable_filter(spark, path).toPandas()
    scores = scores.merge(occ, on="task_id").dropna(subset=["score"])
    got = q.top_k_per_scheme(spark, path).toPandas()
    for scheme, part in scores.groupby("scheme"):
        want = part.sort_values(["score", "occupation", "task_id"], ascending=[False, True, True]).head(15)["task_id"].tolist()
        assert got[got.scheme == scheme].sort_values("rank")["task_id"].tolist() == want


def test_approx_cutoffs_within_rank_tolerance(spark):
    path = data_dir("sf0.01")
    roi_vals = np.sort(q.minmax_scale(spark, path).toPandas()["roi_index"].dropna().to_numpy())
    fr_vals = np.sort(q.friction_score(spark, path).toPandas()["friction_score"].dropna().to_numpy())
    for r in q.approx_quantile_thresholds(spark, path).collect():
        vals = roi_vals if r.measure == "roi_index" else fr_vals
        n = len(vals)
        target = r.q * (n - 1)
        positions = np.nonzero(vals == r.value)[0]
        assert len(positions) > 0
        assert np.min(np.abs(positions - target)) <= 0.01 * n + 1
