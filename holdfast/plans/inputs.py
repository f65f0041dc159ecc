"""Input loaders and default dates shared by multiple jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.audiences import with_eligibility
from holdfast.operators.profiles import build_member_table
from holdfast.operators.renewals import get_renewal_outcomes
from holdfast.operators.scores import with_current_score
from holdfast.operators.validation import filter_valid_rfm, nullify_non_finite
from holdfast.runtime import materialize
from holdfast.sources.csv_tables import read_members_csv, read_scored_csv
from holdfast.sources.tables import read_table

# Default membership year for reports (start inclusive, end exclusive).
YEAR_START = date(2025, 1, 1)
NEXT_YEAR_START = date(2026, 1, 1)
# Snapshot features use data before this date; labels cover the year starting on it.
SNAPSHOT_DATE = date(2024, 1, 1)


def members(
    spark: SparkSession, data_dir: str, members_csv: str | None = None
) -> DataFrame:
    """Load the member snapshot, or the member table at ``members_csv`` if given."""
    if members_csv:
        # Jobs scan the member table several times, so materialize it to parse the CSV only once.
        return materialize(read_members_csv(spark, members_csv))
    return read_table(spark, data_dir, "members_raw")


def load_valid_rfm_members(
    spark: SparkSession, data_dir: str, members_csv: str | None = None
) -> DataFrame:
    """Load members with non-null, finite recency, frequency and monetary values."""
    return filter_valid_rfm(members(spark, data_dir, members_csv))


def scored(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Load the snapshot with its latest logged scores, or the table at ``scored_csv`` if given."""
    if scored_csv:
        return materialize(nullify_non_finite(read_scored_csv(spark, scored_csv)))
    return with_current_score(
        members(spark, data_dir), read_table(spark, data_dir, "score_log")
    )


def load_candidates(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Load scored members with campaign eligibility flags, which are computed before any join."""
    if scored_csv:
        return with_eligibility(scored(spark, data_dir, scored_csv))
    flagged_members = with_eligibility(members(spark, data_dir))
    return with_current_score(flagged_members, read_table(spark, data_dir, "score_log"))


def build_members_as_of(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Build a point-in-time member table from accounts, purchases and renewal bills."""
    return build_member_table(
        read_table(spark, data_dir, "member_accounts"),
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "renewal_bills"),
        as_of,
    )


def renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all renewals with their outcomes."""
    return get_renewal_outcomes(read_table(spark, data_dir, "renewal_bills"))
