"""Stage DataFrames over one folder of raw tables, built once per instance.

Cleaning and rollup stages are lazy plans.  The cohort's ratings, the task
master and the two score tables are stored in the shared folder when first used
(as the preparation and scoring jobs store them), so each later query starts
from a short plan over a small table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..operators import cleaning, cohort, friction, master, portfolio, releases, rollups, roi, rules, sensitivity
from ..sources.csv import repair_stored_text
from .. import schemas
from ..session import input_fingerprint, materialize, materialize_once
from ..sources.tables import RawTables, read_raw_tables


class Workbench:
    """The stages of the preparation and scoring jobs for one input folder."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, raw: RawTables | None = None, store_stages: bool = True
    ):
        self.spark = spark
        self.folder = folder
        self._raw = raw
        # Stage tables (master, scores) are written to the shared folder and
        # read back, so downstream plans stay short and are not recomputed.
        self.store_stages = store_stages

    @cached_property
    def _inputs_key(self) -> tuple:
        """Identity of the raw inputs: their files' paths, sizes and modification times."""
        if self._raw is not None or self.folder is None:
            return ("in-memory", id(self))
        paths = [f"{self.folder.rstrip('/')}/{n}.parquet" for n in schemas.RAW_TABLES]
        return input_fingerprint(self.spark, paths)

    def _store(self, df: DataFrame, label: str) -> DataFrame:
        """Store a stage table once per session and inputs (see ``materialize_once``)."""
        if not self.store_stages:
            return df
        if self._raw is not None:
            return materialize(df, label)
        return materialize_once(df, label, (label, self._inputs_key))

    @cached_property
    def raw(self) -> RawTables:
        return self._raw if self._raw is not None else read_raw_tables(self.spark, self.folder)

    # preparation ---------------------------------------------------------
    @cached_property
    def clean_tasks(self) -> DataFrame:
        return cleaning.clean_tasks(self.raw.task_statements)

    @cached_property
    def clean_expert(self) -> DataFrame:
        """Cleaned expert ratings of all occupations."""
        return cleaning.clean_expert_ratings(self.raw.expert_ratings)

    @cached_property
    def clean_worker(self) -> DataFrame:
        """Cleaned worker answers of all occupations."""
        return cleaning.clean_worker_responses(self.raw.worker_desires)

    @cached_property
    def clean_profiles(self) -> DataFrame:
        return cleaning.clean_worker_profiles(self.raw.worker_metadata)

    @cached_property
    def cohort_tasks(self) -> DataFrame:
        return cohort.cohort_tasks(self.clean_tasks)

    @cached_property
    def cohort_titles(self) -> DataFrame:
        """The cohort's few titles, stored so that joins with them are planned by their true size."""
        return self._store(cohort.cohort_titles(self.cohort_tasks), "cohort_titles")

    @cached_property
    def cohort_expert(self) -> DataFrame:
        """Cleaned ratings of the cohort, filtered before they are deduplicated and stored."""
        rows = cohort.in_cohort(cleaning.clean_expert_ratings(self.raw.expert_ratings), self.cohort_titles)
        return self._store(rows, "cohort_expert_ratings")

    @cached_property
    def cohort_worker(self) -> DataFrame:
        """Cleaned answers of the cohort, filtered before they are deduplicated and stored."""
        rows = cohort.in_cohort(cleaning.clean_worker_responses(self.raw.worker_desires), self.cohort_titles)
        return self._store(rows, "cohort_worker_responses")

    @cached_property
    def expert_rollup(self) -> DataFrame:
        return rollups.expert_rollup(self.cohort_expert)

    @cached_property
    def worker_rollup(self) -> DataFrame:
        return rollups.worker_rollup(self.cohort_worker)

    @cached_property
    def task_master(self) -> DataFrame:
        """The task master, stored once per workbench (see ``materialize``)."""
        df = master.task_master(self.cohort_tasks, self.expert_rollup, self.worker_rollup)
        return self._store(df, "task_master")

    @cached_property
    def full_master(self) -> DataFrame:
        """The task master with the tasks of every occupation in the cohort."""
        titles = cohort.cohort_titles(self.clean_tasks)
        ratings = [cohort.in_cohort(rows, titles) for rows in (self.clean_expert, self.clean_worker)]
        df = master.task_master(self.clean_tasks, rollups.expert_rollup(ratings[0]), rollups.worker_rollup(ratings[1]))
        return self._store(df, "full_master")

    def release_masters(self, until: str) -> DataFrame:
        """The task masters of the release with ratings received before ``until`` and of the full one."""
        is_early = F.col("received_at") < F.lit(until).cast(self.cohort_worker.schema["received_at"].dataType)
        df = releases.release_masters(self.cohort_tasks, self.cohort_expert, self.cohort_worker, is_early)
        return self._store(df, f"release_masters_{until[:10]}")

    @cached_property
    def worker_level(self) -> DataFrame:
        return master.worker_level(self.cohort_worker, self.clean_profiles)

    @cached_property
    def label_consistency(self) -> DataFrame:
        return cohort.label_consistency(
            self.raw.task_statements,
            {"expert_ratings": self.raw.expert_ratings, "worker_desires": self.raw.worker_desires},
        )

    # scoring --------------------------------------------------------------
    @cached_property
    def roi_scores(self) -> DataFrame:
        df = roi.roi_scores(self.task_master)
        return self._store(df, "roi_scores")

    @cached_property
    def roi_table(self) -> DataFrame:
        df = roi.label_roi_scores(self.roi_scores)
        return self._store(df, "roi_table")

    @cached_property
    def friction_scores(self) -> DataFrame:
        df = friction.friction_scores(self.task_master)
        return self._store(df, "friction_scores")

    @cached_property
    def friction_table(self) -> DataFrame:
        return self.friction_scores.select(*friction.FRICTION_TABLE_COLUMNS)

    @cached_property
    def recommendations_by_task(self) -> DataFrame:
        return rules.with_recommendations(self.task_master).select("task_id", "agent_role", "human_skills")

    @cached_property
    def portfolio_view(self) -> DataFrame:
        """The portfolio over stored score tables, with mis-decoded text repaired on read."""
        roi_part = repair_stored_text(
            self.roi_table.select("task_id", "occupation", "task", "wage", "roi_index", "strategy_zone", "data_confidence")
        )
        friction_part = repair_stored_text(
            self.friction_table.select("task_id", "friction_score", "risk_flag", "main_reason")
        )
        return portfolio.portfolio_view(roi_part, friction_part, self.recommendations_by_task)

    # sensitivity ----------------------------------------------------------
    @cached_property
    def weight_schemes(self) -> DataFrame:
        return sensitivity.weight_schemes(self.friction_scores)

    @cached_property
    def scheme_scores(self) -> DataFrame:
        df = sensitivity.scheme_scores(self.friction_scores, self.weight_schemes, keep=["occupation"])
        return self._store(df, "scheme_scores")

    @cached_property
    def scheme_top(self) -> DataFrame:
        return sensitivity.top_k_per_scheme(self.scheme_scores)

    @cached_property
    def scheme_pairs(self) -> DataFrame:
        return sensitivity.scheme_pairs(self.spark, [*[n for n, _ in S.FRICTION_SCHEMES], sensitivity.PCA_SCHEME])
