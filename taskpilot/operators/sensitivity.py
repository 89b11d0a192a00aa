"""How stable the friction and ROI rankings are under other weightings.

Friction side: a data-driven weight scheme from the first principal
component of the four friction components is listed beside the fixed
schemes; every scoreable task is rescored under each scheme, and the
schemes are compared pairwise by Spearman correlation and by the overlap of
their top-15 lists.

ROI side: the product model is rank-correlated with its own factors,
rescored under other exposure weightings, and compared with additive
models.

Every comparison is a grouped aggregate over a long table of
``(group, task, score)`` rows, so all schemes, scenarios or model pairs are
evaluated in one distributed pass; only tiny per-group results (a 4x4
covariance row, a few correlations) are finished in Python, inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.numeric import round_half_even
from ..functions.stats import correlation_p_value_udf, least_squares, spearman
from .roi import exposure

WEIGHT_COLUMNS = ("w_gap", "w_security", "w_enjoyment", "w_agency")
PCA_SCHEME = "pca"


# PCA weights ---------------------------------------------------------------------------


def _moment_columns(cols: Sequence[str]) -> list[Column]:
    """Count, means and population covariances of ``cols`` in one aggregate."""
    out = [F.count(F.lit(1)).alias("n")]
    out += [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                out.append(F.covar_pop(a, b).alias(f"cov_{i}_{j}"))
    return out


def _leading_component(k: int):
    """``mapInPandas`` function: squared loadings and explained share of the first component.

    Input rows hold the moments of ``_moment_columns``; the k x k correlation
    matrix of the standardised columns is formed (a zero deviation counts as
    1, so a constant column contributes a zero row and column) and its
    leading eigenvector taken.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                if not r["n"]:
                    rows.append([np.nan] * (k + 1))
                    continue
                cov = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        v = r[f"cov_{i}_{j}"]
                        cov[i, j] = cov[j, i] = 0.0 if pd.isna(v) else float(v)
                sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
                sd[sd == 0.0] = 1.0
                corr = cov / np.outer(sd, sd)
                values, vectors = np.linalg.eigh(corr)
                lead = vectors[:, int(np.argmax(values))]
                weights = lead**2 / float(np.sum(lead**2))
                total = float(np.sum(values))
                explained = float(np.max(values)) / total if total > 0 else np.nan
                rows.append([*weights.tolist(), explained])
            yield pd.DataFrame(rows, columns=[*WEIGHT_COLUMNS[:k], "explained"])

    return fit


def pca_weights(components: DataFrame, component_cols: Sequence[str] = S.FRICTION_COMPONENTS) -> DataFrame:
    """The ``pca`` scheme: squared first-component loadings of the standardised components.

    Uses rows where every component is non-NULL.  The table-sized work is
    one covariance aggregate; the eigen-decomposition of the resulting 4x4
    matrix runs in a single small task over that one row.
    """
    cols = list(component_cols)
    present = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        present = present & F.col(c).isNotNull()
    complete = components.where(present)
    moments = complete.agg(*_moment_columns(cols))
    schema = ", ".join(f"{w} double" for w in WEIGHT_COLUMNS[: len(cols)]) + ", explained double"
    fitted = moments.mapInPandas(_leading_component(len(cols)), schema)
    return fitted.select(F.lit(PCA_SCHEME).alias("scheme"), *WEIGHT_COLUMNS, "explained")


def weight_schemes(components: DataFrame, fixed=S.FRICTION_SCHEMES) -> DataFrame:
    """The fixed schemes (explained NULL) followed by the ``pca`` scheme; three rows."""
    spark = components.sparkSession
    fixed_df = spark.createDataFrame(
        [(name, *[float(w) for w in ws], None) for name, ws in fixed],
        "scheme string, " + ", ".join(f"{w} double" for w in WEIGHT_COLUMNS) + ", explained double",
    )
    return fixed_df.unionByName(pca_weights(components))


# scheme scores and comparisons -----------------------------------------------------------


def scheme_scores(components: DataFrame, schemes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Long table ``(task_id, scheme, score, *keep)``: each task rescored under each scheme.

    ``score = round(100 x sum(weight x component), 2)`` with halves to even;
    a NULL component makes the score NULL.  The scheme table has a handful
    of rows and is broadcast.
    """
    total = None
    for w, c in zip(WEIGHT_COLUMNS, S.FRICTION_COMPONENTS, strict=True):
        term = F.col(w) * F.col(c)
        total = term if total is None else total + term
    return components.crossJoin(F.broadcast(schemes.select("scheme", *WEIGHT_COLUMNS))).select(
        "task_id", "scheme", round_half_even(total * F.lit(100.0), 2).alias("score"), *keep
    )


def top_k_per_group(
    long: DataFrame, group: str, score: str, k: int, tie_break: Sequence[str], rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` highest non-NULL scores of every group, numbered from 1.

    Ties are broken by ``tie_break`` ascending.  Spark plans the rank filter
    as a per-partition group limit before the shuffle, so at most ``k`` rows
    per group and partition move.
    """
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), *[F.col(c).asc() for c in tie_break])
    ranked = long.where(F.col(score).isNotNull()).withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(rank_col) <= k)


def top_k_per_scheme(scores: DataFrame, k: int = S.SCHEME_TOP_K) -> DataFrame:
    """Stacked top-``k`` lists of every scheme, ties by occupation then task id."""
    top = top_k_per_group(scores, "scheme", "score", k, ["occupation", "task_id"])
    return top.select("scheme", "rank", "task_id", "occupation", "score")


def scheme_pairs(spark, names: Sequence[str]) -> DataFrame:
    """Every pair of ``names`` in declaration order, with its position."""
    pairs = [(a, b, i) for i, (a, b) in enumerate((a, b) for x, a in enumerate(names) for b in names[x + 1 :])]
    return spark.createDataFrame(pairs, "scheme_a string, scheme_b string, _pair int")


def top_k_overlap(top: DataFrame, pairs: DataFrame, k: int = S.SCHEME_TOP_K) -> DataFrame:
    """Tasks shared by the top lists of each scheme pair; ``k`` stays the list size.

    The top lists hold at most ``k`` rows per scheme, so the self-join is
    small; pairs without a shared task keep overlap 0.
    """
    a = top.select(F.col("scheme").alias("scheme_a"), "task_id")
    b = top.select(F.col("scheme").alias("scheme_b"), "task_id")
    shared = a.join(b, "task_id").groupBy("scheme_a", "scheme_b").agg(F.count(F.lit(1)).alias("_shared"))
    return (
        pairs.join(shared, ["scheme_a", "scheme_b"], "left")
        .select(
            "scheme_a",
            "scheme_b",
            F.coalesce(F.col("_shared"), F.lit(0)).cast("bigint").alias("overlap"),
            F.lit(k).cast("bigint").alias("k"),
            "_pair",
        )
    )


def paired_scores(scores: DataFrame, pairs: DataFrame, group: str = "scheme", score: str = "score") -> DataFrame:
    """``(scheme_a, scheme_b, task_id, x, y)``: each task's scores under both schemes of a pair."""
    entry = F.struct(F.col(group).alias("key"), F.col(score).alias("value"))
    by_task = scores.groupBy("task_id").agg(F.map_from_entries(F.collect_list(entry)).alias("_scores"))
    # A few pairs of schemes, each read from the task's own scores.
    paired = by_task.crossJoin(F.broadcast(pairs.select("scheme_a", "scheme_b")))
    return paired.select(
        "scheme_a", "scheme_b", "task_id", F.col("_scores")[F.col("scheme_a")].alias("x"), F.col("_scores")[F.col("scheme_b")].alias("y")
    )


def scheme_agreement(scores: DataFrame, top: DataFrame, pairs: DataFrame, k: int = S.SCHEME_TOP_K) -> DataFrame:
    """Spearman rho (4 decimals), its two-sided p-value (6 decimals) and top-k overlap per pair.

    Ranks are average ranks over the tasks where both scores are non-NULL;
    the p-value uses the unrounded rho.  A constant score list gives NULL rho
    and p-value.
    """
    rho = spearman(paired_scores(scores, pairs), "x", "y", ["scheme_a", "scheme_b"])
    overlap = top_k_overlap(top, pairs, k)
    joined = overlap.join(rho, ["scheme_a", "scheme_b"], "left")
    return joined.select(
        "scheme_a",
        "scheme_b",
        F.round(F.col("rho"), 4).alias("rho"),
        F.round(correlation_p_value_udf(F.col("rho"), F.col("n")), 6).alias("p_value"),
        "overlap",
        "k",
        "_pair",
    )


# ROI sensitivity --------------------------------------------------------------------------

ROI_FACTORS = (
    "market_scale",
    "task_exposure",
    "automation_potential",
    "time_share",
    "frequency_intensity",
    "importance_intensity",
)


def scored_roi(roi: DataFrame) -> DataFrame:
    """Complete ROI rows with a non-NULL index: the population of the ROI comparisons."""
    return roi.where(F.col("is_complete") & F.col("roi_index").isNotNull())


def component_correlation(roi: DataFrame, factors: Sequence[str] = ROI_FACTORS) -> DataFrame:
    """Spearman rho between the ROI index and each factor over complete tasks."""
    done = roi.where(F.col("is_complete"))
    long = done.select(
        "task_id",
        F.col("roi_index").alias("x"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("component"), F.col(f).alias("y")) for f in factors])).alias("_f"),
    ).select("_f.component", "task_id", "x", "_f.y")
    spark = roi.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(factors)], "component string, _pos int")
    rho = spearman(long, "x", "y", ["component"])
    return F.broadcast(order).join(rho, "component", "left").orderBy("_pos").select("component", "rho")


def _top_ids(long: DataFrame, group: str, score: str, k: int) -> DataFrame:
    return top_k_per_group(long, group, score, k, ["task_id"]).select(group, "task_id")


def exposure_sensitivity(roi: DataFrame, scenarios=S.EXPOSURE_SCENARIOS, k: int = S.ROI_TOP_K) -> DataFrame:
    """Each exposure weighting: Spearman rho against the base index and top-``k`` retention."""
    spark = roi.sparkSession
    base = scored_roi(roi)
    sc = spark.createDataFrame(
        [(name, *[float(w) for w in ws], i) for i, (name, ws) in enumerate(scenarios)],
        "scenario string, w_time double, w_frequency double, w_importance double, _pos int",
    )
    weights = (F.col("w_time"), F.col("w_frequency"), F.col("w_importance"))
    long = base.crossJoin(F.broadcast(sc.select("scenario", "w_time", "w_frequency", "w_importance"))).select(
        "scenario",
        "task_id",
        "roi_index",
        (F.col("market_scale") * exposure(weights) * F.col("automation_potential")).alias("score"),
    )
    rho = spearman(long, "score", "roi_index", ["scenario"])
    base_top = base.where(F.col("roi_index").isNotNull()).orderBy(F.col("roi_index").desc(), "task_id").limit(k)
    retained = (
        _top_ids(long, "scenario", "score", k)
        .join(base_top.select("task_id"), "task_id")
        .groupBy("scenario")
        .agg(F.count(F.lit(1)).alias("_kept"))
    )
    return (
        F.broadcast(sc)
        .join(rho, "scenario", "left")
        .join(retained, "scenario", "left")
        .orderBy("_pos")
        .select(
            "scenario",
            "w_time",
            "w_frequency",
            "w_importance",
            "rho",
            F.coalesce(F.col("_kept"), F.lit(0)).cast("bigint").alias("top10_retained"),
        )
    )


BASE_MODEL = "base"


def model_scores(roi: DataFrame, models=S.ADDITIVE_MODELS) -> DataFrame:
    """Long ``(task_id, model, score)``: the base index and every additive model."""
    base = scored_roi(roi)
    factors = ("market_scale", "task_exposure", "automation_potential")
    entries = [F.struct(F.lit(BASE_MODEL).alias("model"), F.col("roi_index").alias("score"))]
    for name, ws in models:
        total = None
        for w, f in zip(ws, factors, strict=True):
            term = F.lit(float(w)) * F.col(f)
            total = term if total is None else total + term
        entries.append(F.struct(F.lit(name).alias("model"), total.alias("score")))
    return base.select("task_id", "occupation", F.explode(F.array(*entries)).alias("_m")).select(
        "task_id", "occupation", "_m.model", "_m.score"
    )


def model_form_sensitivity(roi: DataFrame, models=S.ADDITIVE_MODELS) -> DataFrame:
    """Spearman matrix of the base index and the additive models, as ordered pairs.

    Each unordered pair is computed once and mirrored; the diagonal is 1.  Without
    complete tasks the other pairs are there with a NULL.
    """
    spark = roi.sparkSession
    names = [BASE_MODEL, *[m for m, _ in models]]
    scores = model_scores(roi, models).withColumnRenamed("model", "scheme")
    pairs = scheme_pairs(spark, names)
    rho = spearman(paired_scores(scores, pairs), "x", "y", ["scheme_a", "scheme_b"]).select(
        F.col("scheme_a").alias("model_a"), F.col("scheme_b").alias("model_b"), "rho"
    )
    mirrored = rho.select(F.col("model_b").alias("model_a"), F.col("model_a").alias("model_b"), "rho")
    every = [(a, b, i, j) for i, a in enumerate(names) for j, b in enumerate(names)]
    every = spark.createDataFrame(every, "model_a string, model_b string, _pa int, _pb int")
    same = F.when(F.col("_pa") == F.col("_pb"), F.lit(1.0))
    return (
        every.join(rho.unionByName(mirrored), ["model_a", "model_b"], "left")
        .orderBy("_pa", "_pb")
        .select("model_a", "model_b", F.coalesce(same, F.col("rho")).alias("rho"))
    )


def stable_top_k(roi: DataFrame, models=S.ADDITIVE_MODELS, k: int = S.ROI_TOP_K) -> DataFrame:
    """Tasks in the top ``k`` of the base index and of every additive model, with their scores."""
    names = [BASE_MODEL, *[m for m, _ in models]]
    scores = model_scores(roi, models)
    top = _top_ids(scores, "model", "score", k)
    stable = top.groupBy("task_id").agg(F.count(F.lit(1)).alias("_in")).where(F.col("_in") == len(names))
    wide = (
        scores.join(stable.select("task_id"), "task_id", "left_semi")
        .groupBy("task_id", "occupation")
        .pivot("model", names)
        .agg(F.first("score"))
    )
    return wide.select(
        "task_id", "occupation", F.col(BASE_MODEL).alias("roi_index"), *[m for m, _ in models]
    ).orderBy(F.col("roi_index").desc(), "task_id")


# trend lines ---------------------------------------------------------------------------


def ols_trend(master: DataFrame, friction: DataFrame) -> DataFrame:
    """Least-squares lines: desire on capacity over all tasks, friction on raw gap per risk flag."""
    overall = master.agg(*least_squares("expert_capacity", "worker_desire")).select(
        F.lit("desire_on_capacity").alias("fit"), F.lit("all").alias("group"), "slope", "intercept", "r2", "n"
    )
    per_flag = (
        friction.where(F.col("risk_flag").isNotNull())
        .groupBy("risk_flag")
        .agg(*least_squares("gap_raw", "friction_score"))
        .select(
            F.lit("friction_on_gap").alias("fit"), F.col("risk_flag").alias("group"), "slope", "intercept", "r2", "n"
        )
    )
    return overall.unionByName(per_flag)
