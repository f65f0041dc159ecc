"""Streaming jobs that process all available input files and then stop.

When rerun with the same ``output_dir``, each resumes from its checkpoint and reads only new files.
To run a job continuously, call ``start`` with an interval on its class in ``holdfast.streaming``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.churn import LIGHT_BOOSTING, Boosting, ChurnModel
from holdfast.operators.validation import filter_complete_members
from holdfast.plans import inputs
from holdfast.plans.modelling import MODEL_FOLDER
from holdfast.runtime import resolve_output_dir
from holdfast.sources import files
from holdfast.sources.tables import stream_table
from holdfast.streaming.member_lines import CsvIngestJob, RecordScoring
from holdfast.streaming.receipts import (
    CampaignConversions,
    DailyTierSpend,
    LapseAlerts,
    MemberProfileStream,
)
from holdfast.streaming.scores import RiskAlerts, SegmentDashboard


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return files.join(resolve_output_dir(spark, output_dir), name)


def stream_member_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = inputs.NEXT_YEAR_START,
) -> DataFrame:
    """Update each member's recency, frequency, spend and visit band as receipts arrive."""
    job = MemberProfileStream(
        spark, _folder(spark, output_dir, "member_profile"), as_of
    )
    return job.catch_up(stream_table(spark, data_dir, "purchases"))


def stream_daily_tier_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily visits, distinct shoppers and spend per member tier as receipts arrive."""
    job_dir = _folder(spark, output_dir, "daily_tier_spend")
    job = DailyTierSpend(spark, job_dir, inputs.members(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "purchases"))


def stream_lapse_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = inputs.NEXT_YEAR_START,
) -> DataFrame:
    """Detect members who are inactive for more than 90 days, and record when they reactivate."""
    job = LapseAlerts(spark, _folder(spark, output_dir, "lapse_alerts"), as_of)
    return job.catch_up(stream_table(spark, data_dir, "purchases"))


def stream_campaign_conversions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join incoming campaign contacts to purchases made within the following 14 days."""
    job = CampaignConversions(spark, _folder(spark, output_dir, "campaign_conversions"))
    return job.catch_up(
        stream_table(spark, data_dir, "campaign_contacts"),
        stream_table(spark, data_dir, "purchases"),
    )


def stream_segment_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update segment sizes, risk and recovery opportunity as new scores replace old ones."""
    job_dir = _folder(spark, output_dir, "segment_dashboard")
    job = SegmentDashboard(spark, job_dir, inputs.members(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "score_log"))


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a member's churn probability rises above the at-risk threshold."""
    job = RiskAlerts(spark, _folder(spark, output_dir, "risk_alerts"))
    return job.catch_up(stream_table(spark, data_dir, "score_log"))


def stream_csv_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine incoming member export lines and report counts per file."""
    job = CsvIngestJob(spark, _folder(spark, output_dir, "csv_intake"))
    return job.catch_up(stream_table(spark, data_dir, "member_csv_lines"))


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    boosting: Boosting = LIGHT_BOOSTING,
) -> DataFrame:
    """Score incoming member records using a saved model with fixed bin edges and encodings.

    If ``model_dir`` is omitted, a model is trained on the member snapshot before the first run and
    reused by all later runs.
    """
    job_dir = _folder(spark, output_dir, "churn_scoring")
    if model_dir is None:
        model_dir = files.join(job_dir, MODEL_FOLDER)
        if not ChurnModel.is_saved(spark, model_dir):
            members = filter_complete_members(inputs.members(spark, data_dir))
            ChurnModel.fit(members, boosting).save(spark, model_dir)
    job = RecordScoring(spark, job_dir, model_dir)
    return job.catch_up(stream_table(spark, data_dir, "member_csv_lines"))
