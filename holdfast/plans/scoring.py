"""Jobs that score members and publish the scores for reporting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.members import is_at_risk
from holdfast.functions.numeric import as_indicator
from holdfast.models.churn import (
    FULL_BOOSTING,
    Boosting,
    TrainingSet,
    select_holdout,
    with_prediction,
)
from holdfast.models.clustering import TEN_STARTS, RestartConfig, with_kmeans_segment
from holdfast.operators import dashboard, evaluation, lifts, revenue
from holdfast.operators.validation import find_incomplete_members
from holdfast.plans import inputs
from holdfast.plans.modelling import MODEL_FOLDER
from holdfast.runtime import run_concurrently, materialize, resolve_output_dir
from holdfast.schemas import PUBLISHED_MEMBERS_SCHEMA, SCORED_MEMBERS_SCHEMA
from holdfast.sources import files
from holdfast.sources.csv_tables import read_csv, store_report, write_csv

SCORED_FOLDER = "members_scored"
PUBLISHED_FOLDER = "members_published"


def write_scores(
    members: DataFrame,
    folder: str,
    boosting: Boosting = FULL_BOOSTING,
    restarts: RestartConfig = TEN_STARTS,
) -> DataFrame:
    """Segment and score members, write the ``score_members`` outputs and return the scored rows."""
    spark = members.sparkSession
    write_csv(find_incomplete_members(members), files.join(folder, "set_aside"))

    training_set = TrainingSet.of(members)
    model, segmented = run_concurrently(
        spark,
        [
            partial(training_set.fit, boosting),
            partial(with_kmeans_segment, training_set.rows, restarts=restarts),
        ],
    )
    scored = materialize(
        with_prediction(segmented, model.classifier).select(
            *SCORED_MEMBERS_SCHEMA.names
        )
    )

    metrics = evaluation.build_quality_report(
        select_holdout(scored), with_untuned_accuracy=True
    )
    reports = {
        "model_report": metrics.unionByName(revenue.build_recovery_report(scored)),
        "segment_summary": dashboard.summarize_segments(scored),
        "retention_lifts": lifts.compute_retention_lifts(scored),
    }
    write_tasks = [
        partial(model.save, spark, files.join(folder, MODEL_FOLDER)),
        partial(write_csv, scored, files.join(folder, SCORED_FOLDER)),
        *[
            partial(store_report, df, folder, name, log=True)
            for name, df in reports.items()
        ],
    ]
    run_concurrently(spark, write_tasks)
    return scored


def score_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members_csv: str | None = None,
    boosting: Boosting = FULL_BOOSTING,
    restarts: RestartConfig = TEN_STARTS,
) -> DataFrame:
    """Add RFM scores and segments, train and evaluate the churn model, and score every member.

    Reads ``members_csv`` if provided, otherwise the member snapshot. Writes the CSV directories
    ``members_scored`` and ``set_aside`` (incomplete members with a reason), the ``model``, and the
    reports ``model_report``, ``segment_summary`` and ``retention_lifts``.
    """
    members = inputs.members(spark, data_dir, members_csv)
    return write_scores(
        members, resolve_output_dir(spark, output_dir), boosting, restarts
    )


def read_published_members(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``publish_scored_members`` from ``output_dir``."""
    path = files.join(output_dir, PUBLISHED_FOLDER)
    return read_csv(
        spark, path, PUBLISHED_MEMBERS_SCHEMA, made_by="publish_scored_members"
    )


def publish_scored_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all members with their current score from the score log to ``members_published``.

    Returns the data read back from CSV, as reporting consumers will see it.
    """
    folder = resolve_output_dir(spark, output_dir)
    scored = inputs.scored(spark, data_dir).withColumn(
        "churn_predicted", as_indicator(is_at_risk())
    )
    write_csv(scored, files.join(folder, PUBLISHED_FOLDER))
    return read_published_members(spark, folder)
