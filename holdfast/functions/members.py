"""Business rules of the membership programme as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.numeric import ColumnOrName, as_column, round_half_even


def member_id_of(member_no: ColumnOrName) -> Column:
    """Format a member id as ``M`` plus the member number, zero-padded to at least six digits."""
    return F.format_string("M%06d", member_no)


def member_no_of(member_id: ColumnOrName) -> Column:
    """Extract the member number from a member id; null if it cannot be parsed."""
    return F.substr(member_id, F.lit(2)).try_cast("bigint")


def visit_band(
    visits: ColumnOrName,
    low_max: int = policy.LOW_MAX_VISITS,
    medium_max: int = policy.MEDIUM_MAX_VISITS,
) -> Column:
    """Bucket an annual visit count into low, medium or high; null if the count is null."""
    visits = as_column(visits)
    return (
        F.when(visits <= low_max, "low")
        .when(visits <= medium_max, "medium")
        .when(visits > medium_max, "high")
    )


def spend_tier(
    spend: Column, silver_threshold: Column, gold_threshold: Column
) -> Column:
    """Map spend to a tier, preserving nulls. Spend equal to a threshold gets the lower tier."""
    return (
        F.when(spend > gold_threshold, "Gold")
        .when(spend > silver_threshold, "Silver")
        .when(spend.isNotNull(), "Bronze")
    )


def is_at_risk(
    probability: ColumnOrName = "churn_probability",
    threshold: float = policy.AT_RISK_THRESHOLD,
) -> Column:
    """Check whether a member is predicted to churn. Unrelated to the segment named At Risk."""
    return as_column(probability) > threshold


def is_at_risk_high_value() -> Column:
    """Check whether a member is in a high-value tier and predicted to churn."""
    return is_at_risk() & F.col("member_tier").isin(*policy.HIGH_VALUE_TIERS)


def fee_revenue(
    n_members: Column, rate: Column | float, fee: float = policy.ANNUAL_FEE
) -> Column:
    """Compute the fee revenue from a fraction of members, rounded to whole dollars.

    Multiplication order matters: reordering the factors can change how values near .5 round.
    """
    return round_half_even(n_members * rate * fee)


def recovery_revenue(
    n_members: Column,
    retained_value: float = policy.RETAINED_VALUE,
    win_back_rate: float = policy.WIN_BACK_RATE,
) -> Column:
    """Compute the expected revenue in dollars of a win-back campaign targeting ``n_members``."""
    return n_members * retained_value * win_back_rate
