"""Retention and spend analytics, including trends over time."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import lifts, renewals, spending
from holdfast.plans import inputs
from holdfast.sources.tables import read_table


def retention_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention lift for cardholders and frequent visitors."""
    return lifts.compute_retention_lifts(inputs.members(spark, data_dir))


def lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the card and visit lifts."""
    return lifts.compute_bootstrap_intervals(inputs.members(spark, data_dir))


def adjusted_card_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardholder retention lift, stratified by visit band and tier."""
    return lifts.compute_stratified_card_lift(inputs.members(spark, data_dir))


def churn_driver_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube of churn and spend by card status, visit band and tier."""
    return lifts.build_churn_cube(inputs.members(spark, data_dir))


def profile_at_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each renewal outcome to the member's purchase activity in the preceding year."""
    purchases = read_table(spark, data_dir, "purchases")
    return renewals.build_profiles_at_renewal(
        inputs.renewals(spark, data_dir), purchases
    )


def renewal_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves by membership year for cardholders and non-cardholders."""
    accounts = read_table(spark, data_dir, "member_accounts")
    return renewals.compute_survival_by_card(inputs.renewals(spark, data_dir), accounts)


def membership_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly opening and closing counts with new, churned and reactivated members."""
    accounts = read_table(spark, data_dir, "member_accounts")
    return renewals.compute_roll_forward(inputs.renewals(spark, data_dir), accounts)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of annual revenue from top spenders, to inform VIP programs."""
    return spending.compute_spend_concentration(
        read_table(spark, data_dir, "purchases")
    )


def tier_migration(
    spark: SparkSession, data_dir: str, from_year: int = inputs.YEAR_START.year - 1
) -> DataFrame:
    """Aggregate account counts and spend by tier transition from ``from_year`` to the next year."""
    return spending.compute_tier_migration(
        read_table(spark, data_dir, "member_accounts"),
        read_table(spark, data_dir, "purchases"),
        from_year,
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active members and spend over time for each monthly signup cohort."""
    return spending.compute_cohort_activity(
        read_table(spark, data_dir, "member_accounts"),
        read_table(spark, data_dir, "purchases"),
    )


def approx_spend_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintile and tier thresholds of member spend for each month."""
    return spending.estimate_monthly_percentiles(
        read_table(spark, data_dir, "purchases")
    )


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct shoppers per month and over the trailing twelve months."""
    return spending.estimate_distinct_shoppers(read_table(spark, data_dir, "purchases"))
