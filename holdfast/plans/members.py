"""Build, validate and profile the member table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import profiles, scaling, tiers, validation
from holdfast.operators.small_tables import with_row_number
from holdfast.plans import inputs
from holdfast.runtime import resolve_output_dir
from holdfast.sources import files
from holdfast.sources.csv_tables import read_members_csv, store_report, write_csv
from holdfast.sources.tables import read_table, overwrite_date_partitions

MEMBERS_FOLDER = "members"
MONTH_STARTS = (
    *(inputs.YEAR_START.replace(month=month) for month in range(1, 13)),
    inputs.NEXT_YEAR_START,
)


def build_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = inputs.YEAR_START,
) -> DataFrame:
    """Build the labelled member table from accounts, receipts and renewal bills.

    To prevent data leakage, features cover the year before ``as_of`` and the label covers the year
    starting on it. Writes the ``members`` CSV directory and the ``member_counts`` report.
    """
    folder = resolve_output_dir(spark, output_dir)
    path = files.join(folder, MEMBERS_FOLDER)
    members = inputs.build_members_as_of(spark, data_dir, as_of)
    write_csv(members, path)
    counts = members.agg(
        F.count("*").alias("members"), F.avg("churned").alias("churn_rate")
    )
    store_report(counts, folder, "member_counts", log=True)
    return read_members_csv(spark, path)


def monthly_member_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Sequence[date] = MONTH_STARTS,
) -> DataFrame:
    """Backfill every member's trailing-year profile and tier for a series of dates.

    Overwrites one ``member_snapshots`` partition per date and leaves other partitions unchanged.
    """
    snapshots = profiles.build_snapshots(
        read_table(spark, data_dir, "member_accounts"),
        read_table(spark, data_dir, "purchases"),
        as_of,
    )
    path = files.join(resolve_output_dir(spark, output_dir), "member_snapshots")
    return overwrite_date_partitions(snapshots, path, "as_of", as_of)


def validate_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members_csv: str | None = None,
) -> DataFrame:
    """Return every missing, unknown, out-of-range or inconsistent value in the member table.

    Fails if a column is missing or has the wrong type. Writes the ``fault_counts`` report.
    """
    violations = validation.find_invalid_values(
        inputs.members(spark, data_dir, members_csv)
    )
    folder = resolve_output_dir(spark, output_dir)
    store_report(validation.fault_counts(violations), folder, "fault_counts", log=True)
    return violations


def reconcile_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = inputs.SNAPSHOT_DATE
) -> DataFrame:
    """Reconcile the member snapshot against accounts and renewal bills before training.

    Reports members without an account, billed members missing from the snapshot, and mismatched
    join dates, card flags and churn labels.
    """
    return validation.reconcile_members(
        inputs.members(spark, data_dir),
        read_table(spark, data_dir, "member_accounts"),
        profiles.build_churn_labels(
            read_table(spark, data_dir, "renewal_bills"), as_of
        ),
        as_of,
    )


def member_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the member table by returning the first ``count`` rows ordered by ``member_no``."""
    preview = inputs.members(spark, data_dir).orderBy("member_no").limit(count)
    return with_row_number(preview, "member_no")


def retier_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each member's tier from their spend and flag tier changes."""
    return tiers.compare_tiers(inputs.members(spark, data_dir))


def spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 85th percentile of spend overall, by visit band and by tier."""
    return tiers.compute_spend_percentiles(inputs.members(spark, data_dir))


def rule_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based churn score for each member, as a baseline for trained models."""
    scored = scaling.with_rule_score(inputs.members(spark, data_dir))
    return scored.select("member_no", "spend_z", "rule_score")
