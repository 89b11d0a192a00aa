"""Worked examples of the scoring model on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taskpilot import schemas
from taskpilot.functions.ranking import average_rank, exact_quantiles
from taskpilot.functions.stats import correlation_p_value
from taskpilot.operators import friction, portfolio, roi, rules
from taskpilot.sources.tables import MissingColumnsError

MASTER_DDL = schemas.TASK_MASTER


def master(spark, rows: list[dict]):
    """A task master holding ``rows``; unspecified columns are NULL."""
    schema = schemas.struct(MASTER_DDL)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


# Scaled by hand: frequency 4.0, 1.6, 5.8 to 0.5, 0.1, 0.8; importance to 0.8, 0.25, 0.5; worker time to
# 0.325, 0.82, 0.55; capacity to 0.6, 0.25, 0.9; market 1/2 for analysts and 2/2 for testers.
ROI_ROWS = [
    dict(task_id=21, soc_code="15-8", occupation="Analyst", task="Sort tickets", wage=64000.0, employment=30000.0,
         frequency=4.0, importance=4.2, expert_capacity=3.4, n_experts=4, n_workers=7, worker_time=2.0),
    dict(task_id=22, soc_code="15-8", occupation="Analyst", task="Interview users", wage=64000.0, employment=30000.0,
         frequency=1.6, importance=2.0, expert_capacity=2.0, n_experts=3, n_workers=8, worker_time=4.2),
    dict(task_id=23, soc_code="15-9", occupation="Tester", task="Replay failures", wage=91000.0, employment=52000.0,
         frequency=5.8, importance=3.0, expert_capacity=4.6, n_experts=6, n_workers=31, worker_time=3.0),
    dict(task_id=24, soc_code="15-9", occupation="Clerk", task="File forms", wage=41000.0, employment=None,
         frequency=2.5, importance=4.4, expert_capacity=1.7, n_experts=5, n_workers=12, worker_time=1.4),
]
POTENTIAL = {21: 0.5 * 0.4875 * 0.6, 22: 0.5 * 0.4975 * 0.25, 23: 1.0 * 0.6 * 0.9}
MIDDLE_INDEX = (POTENTIAL[21] - POTENTIAL[22]) / (POTENTIAL[23] - POTENTIAL[22])


def test_roi_table_example(spark):
    out = {r.task_id: r for r in roi.roi_table(master(spark, ROI_ROWS)).collect()}
    assert {i: out[i].economic_potential for i in POTENTIAL} == pytest.approx(POTENTIAL)
    assert [out[i].roi_index for i in (21, 22, 23)] == pytest.approx([MIDDLE_INDEX, 0.0, 1.0])
    assert [out[i].strategy_zone for i in (21, 22, 23, 24)] == ["consider", "monitor", "automate_now", "insufficient_data"]
    assert [out[i].data_confidence for i in (21, 22, 23, 24)] == ["medium", "high", "high", "insufficient_data"]
    assert out[24].roi_index is None and out[24].time_share is None and not out[24].is_complete


def test_zone_thresholds_of_example(spark):
    t = roi.zone_thresholds(roi.roi_scores(master(spark, ROI_ROWS))).first()
    assert t["_q_lo"] == pytest.approx(0.8 * MIDDLE_INDEX)
    assert t["_q_hi"] == pytest.approx((MIDDLE_INDEX + 1) / 2)


def test_fixed_zone_cutoffs(spark):
    df = spark.createDataFrame([(0.12,), (None,), (0.6,), (0.3,), (0.59,)], "roi_index double")
    zones = [r.strategy_zone for r in roi.strategy_zone_fixed(df, 0.3, 0.6).collect()]
    assert zones == ["monitor", "insufficient_data", "automate_now", "consider", "consider"]


def test_missing_required_column_fails_before_running(spark):
    with pytest.raises(MissingColumnsError):
        roi.roi_table(master(spark, ROI_ROWS).drop("frequency"))


# Components by hand (gap, security, enjoyment, agency): 31 has 1, 1, 1, 1; 32 has 1/4, 0, 0, 0; 33 has 0, 1/2, 1/2, 3/7.
FRICTION_ROWS = [
    dict(task_id=31, occupation="Tester", task="Sign off", has_expert_rating=True, has_worker_rating=True,
         expert_capacity=4.5, worker_desire=2.5, worker_job_security=2.0, worker_enjoyment=4.0,
         share_agency_control=0.6, share_agency_empathy=0.3, n_experts=4, n_workers=9),
    dict(task_id=32, occupation="Tester", task="Copy logs", has_expert_rating=True, has_worker_rating=True,
         expert_capacity=3.5, worker_desire=3.0, worker_job_security=4.0, worker_enjoyment=2.0,
         share_agency_control=0.1, share_agency_empathy=0.1, share_agency_ethical=0.1, n_experts=2, n_workers=6),
    dict(task_id=33, occupation="Analyst", task="Draft plans", has_expert_rating=True, has_worker_rating=True,
         expert_capacity=2.0, worker_desire=4.0, worker_job_security=3.0, worker_enjoyment=3.0,
         share_agency_control=0.2, share_agency_empathy=0.2, share_agency_ethical=0.35, n_experts=1, n_workers=4),
    dict(task_id=34, occupation="Analyst", task="Unrated", has_expert_rating=True, has_worker_rating=False,
         expert_capacity=3.1),
]


def test_friction_table_example(spark):
    rows = friction.order_by_friction(friction.friction_table(master(spark, FRICTION_ROWS))).collect()
    assert [(r.task_id, r.friction_score, r.risk_flag, r.main_reason) for r in rows] == [
        (31, 100.0, "red", "capacity_desire_gap"),
        (33, 35.71, "green", "job_security"),
        (32, 6.25, "green", "capacity_desire_gap"),
    ]
    assert [r.gap_raw for r in rows] == [2.0, -2.0, 0.5]
    assert [r.agency_raw for r in rows] == pytest.approx([0.45, 0.25, 0.1])


def test_friction_by_group_example(spark):
    table = friction.friction_table(master(spark, FRICTION_ROWS))
    answers = spark.createDataFrame(
        [(31, "Neutral", "Some", "None", "1-2 year"), (33, "Neutral", "None", "Some", "1-2 year"),
         (32, "Strong", "Some", None, "3-5 years"), (34, "Strong", "Some", "None", "3-5 years")],
        "task_id long, ai_suffering_attitude string, ai_job_importance_attitude string, ai_tedious_work_attitude string, "
        "experience string",
    )
    got = {(r.dimension, r.value): (r.mean_score, r.pct_red, r.responses) for r in friction.friction_by_group(table, answers).collect()}
    assert len(got) == 8
    assert got["ai_suffering_attitude", "Neutral"] == pytest.approx((67.855, 50.0, 2))
    assert got["ai_job_importance_attitude", "Some"] == pytest.approx((53.125, 50.0, 2))
    assert got["ai_tedious_work_attitude", "None"] == pytest.approx((100.0, 100.0, 1))
    assert got["experience", "3-5 years"] == pytest.approx((6.25, 0.0, 1))


def test_constant_component_is_one_half_everywhere(spark):
    rows = [dict(r, worker_enjoyment=2.0) for r in FRICTION_ROWS[:3]]
    rows[1]["worker_enjoyment"] = None
    comps = friction.friction_components(friction.scoreable_filter(master(spark, rows))).collect()
    assert [c.enjoyment_component for c in comps] == [0.5, 0.5, 0.5]


def test_score_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.28125,)], "x double")
    from taskpilot.functions.numeric import round_half_even

    assert df.select(round_half_even(F.col("x") * 100, 2).alias("r")).first().r == 28.12


def test_average_rank_and_pct(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None)], "task_id long, v double")
    got = {r.task_id: (r.rk, r.pct) for r in average_rank(df, "v", "rk", "pct").collect()}
    assert got == {1: (1.0, 0.25), 2: (2.5, 0.625), 3: (2.5, 0.625), 4: (4.0, 1.0), 5: (None, None)}


def test_average_rank_matches_pandas_on_many_ties(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(7)
    vals = rng.integers(0, 300, 5000).astype(float)
    pdf = pd.DataFrame({"task_id": range(5000), "v": vals})
    df = spark.createDataFrame(pdf).repartition(7)
    got = average_rank(df, "v", "rk").toPandas().set_index("task_id")["rk"].sort_index()
    want = pdf.set_index("task_id")["v"].rank(method="average")
    assert np.allclose(got.to_numpy(), want.to_numpy())
    assert got.sum() == pytest.approx(5000 * 5001 / 2)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "v double")
    got = {r.q: r.value for r in exact_quantiles(df, "v", [0.4, 0.75, 0.5]).collect()}
    assert got[0.4] == pytest.approx(2.4) and got[0.75] == pytest.approx(5.25) and got[0.5] == pytest.approx(3.0)
    empty = df.where("v > 100")
    assert [r.value for r in exact_quantiles(empty, "v", [0.5]).collect()] == [None]


def test_market_scale_example(spark):
    rows = [dict(ROI_ROWS[2], task_id=i, occupation=o, wage=w, employment=1.0) for i, (o, w) in
            enumerate([("a", 10.0), ("b", 20.0), ("c", 20.0), ("d", 30.0)], start=1)]
    flagged = roi.complete_case_flag(master(spark, rows))
    got = {r.occupation: r.market_scale for r in roi.market_scale(flagged).collect()}
    assert got == {"a": 0.25, "b": 0.625, "c": 0.625, "d": 1.0}


def test_agent_role_and_skills(spark):
    rows = [
        dict(task_id=1, share_auto_stress=0.5, share_auto_scale=0.4, worker_human_agency=3.2, share_agency_empathy=0.4),
        dict(task_id=2, share_auto_repetitive=0.4, share_auto_stress=0.4, worker_human_agency=3.19, share_agency_empathy=0.9),
        dict(task_id=3, share_auto_free_time=0.39),
    ]
    m = master(spark, rows)
    roles = {r.task_id: r.agent_role for r in rules.agent_role(m).collect()}
    skills = {r.task_id: r.human_skills for r in rules.human_skills(m).collect()}
    assert roles == {1: "workload_assistant", 2: "qa_agent", 3: "manual_review"}
    assert skills == {1: "communication", 2: "-", 3: "-"}


def test_p_value_closed_form():
    for rho in (0.1, 0.5, -0.8):
        assert correlation_p_value(rho, 4) == pytest.approx(1 - abs(rho), abs=1e-10)
    assert correlation_p_value(None, 10) is None


def test_kpis_are_zero_on_empty_view(spark):
    view = spark.createDataFrame([], ", ".join(f"{c} string" for c in portfolio.PORTFOLIO_COLUMNS)).select(
        F.col("task_id").cast("long"), "strategy_zone", "risk_flag", "agent_role", "human_skills",
        F.col("roi_index").cast("double"), F.col("friction_score").cast("double"),
    )
    b = portfolio.business_kpis(view).first()
    assert b.n_tasks == 0 and b.pct_automate_now == 0.0 and b.pct_red == 0.0 and b.mean_roi is None
    assert portfolio.workforce_kpis(view).first().pct_manual_review == 0.0


def test_grouped_ranks_and_quantiles_match_pandas(spark):
    import numpy as np
    import pandas as pd

    from taskpilot.functions import ranking

    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"task_id": range(4000), "g": rng.integers(0, 3, 4000), "v": rng.integers(0, 500, 4000).astype(float)})
    df = spark.createDataFrame(pdf).repartition(5)
    got = ranking.average_rank(df, "v", "rk", groups=["g"]).toPandas().set_index("task_id")["rk"].sort_index()
    want = pdf.set_index("task_id").groupby("g")["v"].rank(method="average").sort_index()
    assert np.allclose(got.to_numpy(), want.to_numpy())
    q = {r.q: r.value for r in ranking.exact_quantiles(df, "v", [0.1, 0.4, 0.75]).collect()}
    for x in (0.1, 0.4, 0.75):
        assert q[x] == pytest.approx(float(np.quantile(pdf["v"], x)))


def test_histogram_counts_agree_with_its_edges(spark):
    from taskpilot.operators.profiling import histogram

    values = [1.0, 5.0] + [round(1 + i / 10, 1) for i in range(41)] * 3
    df = spark.createDataFrame([("m", "all", 20, x) for x in values], "measure string, group string, bins int, x double")
    rows = histogram(df).collect()
    assert len(rows) == 20
    for r in rows:
        assert r["count"] == sum(r.lo <= x < r.hi or (r.bin == 19 and x >= r.hi) for x in values)


def test_model_pairs_of_an_empty_population(spark):
    from taskpilot.operators.sensitivity import model_form_sensitivity

    rows = model_form_sensitivity(roi.roi_table(master(spark, ROI_ROWS[3:]))).collect()
    assert len(rows) == 16
    assert all((r.rho == 1.0) if r.model_a == r.model_b else r.rho is None for r in rows)


def test_dashboard_lists_the_selected_tasks(spark):
    schema = ", ".join(f"{c} {'long' if c == 'task_id' else 'double' if c in ('wage', 'roi_index', 'friction_score') else 'string'}"
                       for c in portfolio.PORTFOLIO_COLUMNS)
    rows = [dict(task_id=i, wage=w, roi_index=x, strategy_zone="consider", risk_flag="green") for i, w, x in
            [(1, 10.0, 0.2), (2, 10.0, 0.9), (3, 10.0, None), (4, 99.0, 0.5)]]
    view = spark.createDataFrame([tuple(r.get(c) for c in portfolio.PORTFOLIO_COLUMNS) for r in rows], schema)
    refreshed = portfolio.dashboard_refresh(view, portfolio.Selection(wage_range=(0.0, 50.0)))
    found = {(r.figure, r.label): r.value for r in portfolio.dashboard_figures(refreshed).collect()}
    assert {k[1]: v for k, v in found.items() if k[0] == "filtered_task"} == {"1": 0.2, "2": 0.9, "3": None}
    assert {k[1]: v for k, v in found.items() if k[0] == "ranked_task"} == {"2": 1.0, "1": 2.0}
    assert found["business_kpi", "n_tasks"] == 3
