"""Resumable end-to-end pipeline from raw receipts to dashboard files."""

import logging
import uuid
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import HoldfastError, MissingInputError
from holdfast.functions.numeric import as_indicator
from holdfast.models.churn import FULL_BOOSTING, Boosting
from holdfast.models.clustering import TEN_STARTS, RestartConfig
from holdfast.operators.small_tables import create_local_df
from holdfast.plans import inputs
from holdfast.plans.dashboard import export_dashboard
from holdfast.plans.members import MEMBERS_FOLDER, build_members
from holdfast.plans.scoring import SCORED_FOLDER, score_members
from holdfast.runtime import resolve_output_dir
from holdfast.schemas import SCORED_MEMBERS_SCHEMA
from holdfast.sources import files
from holdfast.sources.csv_tables import read_members_csv, read_scored_csv
from holdfast.sources.tables import compute_table_fingerprint

logger = logging.getLogger(__name__)

_RAW_TABLES = ("member_accounts", "purchases", "renewal_bills")


class _Stage(NamedTuple):
    job: Callable[..., DataFrame]
    settings: dict[str, object]
    after: str | None = None
    tables: tuple[str, ...] = ()


class _PipelineRun:
    """Runs the pipeline stages for one output directory and tracks their completion.

    Each stage's run record stores its settings, its input table fingerprints and the ID of the
    upstream run it read. A change to any of these invalidates the stage and everything downstream.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, stages: dict[str, _Stage]
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = folder
        self._stages = stages

    def record(self, name: str) -> dict | None:
        """Return the stage's run record if it completed against the current upstream output."""
        record = files.read_json(self._spark, self._record_path(name))
        is_current = (
            record and record["finished"] and record["read"] == self._upstream_id(name)
        )
        return record if is_current else None

    def is_up_to_date(self, name: str) -> bool:
        record = self.record(name)
        return record is not None and record["settings"] == self._settings(name)

    def execute(self, name: str) -> None:
        stage = self._stages[name]
        upstream_id = self._upstream_id(name)
        if stage.after and upstream_id is None:
            raise MissingInputError(f"{name} has no input yet; run {stage.after} first")
        logger.info("Running %s", name)
        record = {
            "id": uuid.uuid4().hex,
            "read": upstream_id,
            "settings": self._settings(name),
        }
        files.write_json(
            self._spark, self._record_path(name), {**record, "finished": False}
        )
        stage.job(self._spark, self._data_dir, self._folder, **stage.settings)
        files.write_json(
            self._spark, self._record_path(name), {**record, "finished": True}
        )

    def _upstream_id(self, name: str) -> str | None:
        upstream_name = self._stages[name].after
        upstream_record = self.record(upstream_name) if upstream_name else None
        return upstream_record["id"] if upstream_record else None

    def _settings(self, name: str) -> dict[str, str]:
        stage = self._stages[name]
        fingerprints = {
            table: compute_table_fingerprint(self._spark, self._data_dir, table)
            for table in stage.tables
        }
        return {
            key: str(value) for key, value in (stage.settings | fingerprints).items()
        }

    def _record_path(self, name: str) -> str:
        return files.join(self._folder, "stages", f"{name}.json")


def full_retention_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    as_of: date = inputs.YEAR_START,
    boosting: Boosting = FULL_BOOSTING,
    restarts: RestartConfig = TEN_STARTS,
) -> DataFrame:
    """Run the pipeline from raw receipts to dashboard files, resuming any interrupted run.

    The stages are ``build_members``, ``score_members`` and ``export_dashboard``; each reads the
    previous stage's output. A rerun with the same ``output_dir`` skips completed stages whose
    inputs and settings are unchanged. Pass ``stage`` to rerun only that stage. Returns every
    member from ``build_members``, with scores where available.
    """
    folder = resolve_output_dir(spark, output_dir)
    members_csv = files.join(folder, MEMBERS_FOLDER)
    scored_csv = files.join(folder, SCORED_FOLDER)
    scoring_settings = {
        "members_csv": members_csv,
        "boosting": boosting,
        "restarts": restarts,
    }
    stages = {
        "build_members": _Stage(build_members, {"as_of": as_of}, tables=_RAW_TABLES),
        "score_members": _Stage(score_members, scoring_settings, after="build_members"),
        "export_dashboard": _Stage(
            export_dashboard, {"scored_csv": scored_csv}, "score_members"
        ),
    }
    if stage is not None and stage not in stages:
        raise HoldfastError(f"Unknown stage {stage}; choose from {', '.join(stages)}")

    run = _PipelineRun(spark, data_dir, folder, stages)
    for name in stages:
        if name == stage or (stage is None and not run.is_up_to_date(name)):
            run.execute(name)

    if run.record("score_members"):
        scored = read_scored_csv(spark, scored_csv)
    else:
        scored = create_local_df(spark, [], SCORED_MEMBERS_SCHEMA)
    score_columns = (
        "rfm_score",
        "segment",
        "is_holdout",
        "churn_probability",
        "churn_predicted",
    )
    is_scored = as_indicator(F.col("churn_probability").isNotNull())
    return (
        read_members_csv(spark, members_csv)
        .join(scored.select("member_no", *score_columns), "member_no", "left")
        .select(
            "member_no",
            "member_tier",
            "churned",
            is_scored.alias("is_scored"),
            *score_columns,
        )
    )
