"""The batch jobs: quarantine, preparation, ROI scoring, friction scoring and sensitivity.

Each job reads its inputs with declared types, fails before writing when a
required column is missing, writes its tables as one output set (see
``sources.stage_store``) and returns their paths.  Later jobs read the
stored tables, so every job starts from a short plan over materialised
inputs, and a rerun replaces all tables of a job at once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .. import settings as S
from ..operators import cleaning, cohort, friction, master, quarantine, rollups, roi, sensitivity
from ..sources import csv as csv_io
from ..sources import stage_store
from ..sources.tables import read_raw_tables, require_columns

log = logging.getLogger("taskpilot.jobs")


@dataclass(frozen=True)
class QuarantineOutputs:
    expert_ratings: str
    worker_desires: str
    quarantine: str
    problem_counts: str


def quarantine_ratings(spark: SparkSession, folder: str, out_root: str) -> QuarantineOutputs:
    """Check every incoming rating row; keep passing rows by source, and failing ones with their problems.

    Passing and failing rows of a source are written one after the other, to a folder each, and counted by
    problem on the way; to deal them in one write, each task would have to sort its rows.  ``quarantine`` gathers the failing rows of both
    sources, ``problem_counts`` has a row for each source and problem.
    """
    raw = read_raw_tables(spark, folder)
    out = stage_store.OutputSet(spark, out_root, "quarantine")
    profiles = cleaning.clean_worker_profiles(raw.worker_metadata)
    checked = {
        "expert_ratings": quarantine.check_ratings(raw.expert_ratings, raw.task_statements, S.EXPERT_RATINGS),
        "worker_desires": quarantine.check_ratings(raw.worker_desires, raw.task_statements, S.WORKER_RATINGS, profiles),
    }
    failing, counts = [], []
    for source, rows in checked.items():
        seen = {"false": Observation(), "true": Observation()}
        for failed, part in seen.items():
            dealt = rows.where((F.col("problems") != "") == F.lit(failed == "true"))
            dealt.observe(part, *quarantine.problem_counts()).write.parquet(f"{out.path(source)}/failed={failed}")
        counts += [(source, name, n + seen["true"].get[name]) for name, n in seen["false"].get.items()]
        stored = spark.read.schema(rows.schema).parquet(f"{out.path(source)}/failed=true")
        failing.append(stored.select(F.lit(source).alias("source"), "task_id", "user_id", "received_at", "problems"))
    out.store(failing[0].unionByName(failing[1]), "quarantine")
    out.store(spark.createDataFrame(counts, "source string, problem string, rows long").coalesce(1), "problem_counts")
    out.publish()
    for source, name, n in counts:
        log.info("%s: %d rows %s", source, n, name)
    return QuarantineOutputs(*[out.path(n) for n in (*checked, "quarantine", "problem_counts")])


@dataclass(frozen=True)
class MasterOutputs:
    task_master: str
    worker_level: str
    task_master_csv: str


def build_master_tables(spark: SparkSession, folder: str, out_root: str) -> MasterOutputs:
    """Read and clean the raw tables, check titles, filter the cohort, roll up, store.

    Writes ``task_master`` (Parquet and a headered CSV export) and
    ``worker_level`` under ``out_root``; logs title mismatches per rating
    table.  Mismatches change no row.
    """
    raw = read_raw_tables(spark, folder)  # raises on a missing column, before any write
    out = stage_store.OutputSet(spark, out_root, "master_tables")
    cohort_tasks = cohort.cohort_tasks(cleaning.clean_tasks(raw.task_statements))
    # Stored, so that joins with the few titles are planned by their true size.
    titles = out.store(cohort.cohort_titles(cohort_tasks), "cohort_titles")
    # Ratings are filtered to the cohort before they are deduplicated.  The answers are
    # stored, as both the rollup and the answer table start from them.
    cohort_expert = cohort.in_cohort(cleaning.clean_expert_ratings(raw.expert_ratings), titles)
    cohort_worker = out.store(cohort.in_cohort(cleaning.clean_worker_responses(raw.worker_desires), titles), "cohort_answers")
    profiles = cleaning.clean_worker_profiles(raw.worker_metadata)

    # Titles are compared after trimming, so the raw tables give the same pairs.
    mismatches = cohort.label_consistency(
        raw.task_statements, {"expert_ratings": raw.expert_ratings, "worker_desires": raw.worker_desires}
    ).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    for row in mismatches.collect():  # at most one row per rating table
        log.warning("%s: %d task title mismatches", row["source"], row["n"])

    tm = master.task_master(cohort_tasks, rollups.expert_rollup(cohort_expert), rollups.worker_rollup(cohort_worker))
    csv_io.write_csv_bom(out.store(tm, "task_master"), out.path("task_master_csv"))
    out.store(master.worker_level(cohort_worker, profiles), "worker_level")
    out.publish()
    return MasterOutputs(out.path("task_master"), out.path("worker_level"), out.path("task_master_csv"))


def read_master(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored task master (``fmt``: parquet or csv), cast by name to the master schema."""
    if fmt == "csv":
        return csv_io.read_stage_csv(spark, path, schemas.TASK_MASTER)
    df, declared = spark.read.parquet(path), schemas.struct(schemas.TASK_MASTER)
    require_columns(df, S.ROI_REQUIRED_COLUMNS, "task master")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields if f.name in df.columns])


@dataclass(frozen=True)
class RoiOutputs:
    roi_table: str
    roi_table_csv: str


def build_roi_outputs(spark: SparkSession, master_path: str, out_root: str) -> RoiOutputs:
    """Score and classify every stored master task; write the ROI table.

    Writes full precision Parquet for downstream jobs and a CSV export with
    floats at six decimals; logs complete and incomplete task counts.
    """
    tm = read_master(spark, master_path)
    require_columns(tm, S.ROI_REQUIRED_COLUMNS, "task master")
    out = stage_store.OutputSet(spark, out_root, "roi_outputs")
    stored = out.store(roi.roi_table(tm), "roi_table")
    csv_io.write_csv_fixed_precision(stored, out.path("roi_table_csv"))
    out.publish()
    counts = stored.agg(F.count_if("is_complete").alias("c"), F.count_if(~F.col("is_complete")).alias("i")).first()
    log.info("ROI table: %d complete tasks, %d incomplete", counts["c"], counts["i"])
    return RoiOutputs(out.path("roi_table"), out.path("roi_table_csv"))


@dataclass(frozen=True)
class FrictionOutputs:
    friction_table: str
    friction_by_group: str
    friction_table_csv: str
    friction_by_group_csv: str


def build_friction_outputs(
    spark: SparkSession, master_path: str, worker_level_path: str, out_root: str
) -> FrictionOutputs:
    """Score scoreable tasks, break scores down by worker groups, write both tables."""
    tm = read_master(spark, master_path)
    out = stage_store.OutputSet(spark, out_root, "friction_outputs")
    table = out.store(friction.friction_table(tm), "friction_table")
    groups = out.store(friction.friction_by_group(table, spark.read.parquet(worker_level_path)), "friction_by_group")
    csv_io.write_csv_bom(table, out.path("friction_table_csv"))
    csv_io.write_csv_bom(groups, out.path("friction_by_group_csv"))
    out.publish()
    counts = tm.agg(
        F.count_if(~(F.col("has_expert_rating") & F.col("has_worker_rating"))).alias("u")
    ).crossJoin(table.agg(F.count_if(F.col("risk_flag") == "red").alias("r"))).first()
    log.info("friction: %d unscoreable tasks, %d red tasks", counts["u"], counts["r"])
    names = ("friction_table", "friction_by_group", "friction_table_csv", "friction_by_group_csv")
    return FrictionOutputs(*[out.path(n) for n in names])


@dataclass(frozen=True)
class SensitivityOutputs:
    weight_schemes: str
    scheme_scores: str
    top_k_per_scheme: str
    scheme_agreement: str


def build_sensitivity_outputs(spark: SparkSession, master_path: str, out_root: str) -> SensitivityOutputs:
    """Fit PCA weights, rescore under every scheme, compare rankings, write the four tables."""
    tm = read_master(spark, master_path)
    out = stage_store.OutputSet(spark, out_root, "sensitivity_outputs")
    components = out.store(friction.friction_scores(tm), "friction_components")
    schemes = out.store(sensitivity.weight_schemes(components), "weight_schemes")
    scores = out.store(sensitivity.scheme_scores(components, schemes, keep=["occupation"]), "scheme_scores")
    top = out.store(sensitivity.top_k_per_scheme(scores), "top_k_per_scheme")
    names = [*[n for n, _ in S.FRICTION_SCHEMES], sensitivity.PCA_SCHEME]
    out.store(sensitivity.scheme_agreement(scores, top, sensitivity.scheme_pairs(spark, names)), "scheme_agreement")
    out.publish()
    return SensitivityOutputs(*[out.path(n) for n in ("weight_schemes", "scheme_scores", "top_k_per_scheme", "scheme_agreement")])
