"""Spend tiers and the exact spend percentiles that define them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.members import spend_tier
from holdfast.functions.numeric import finite_or_null, as_indicator
from holdfast.operators.order_statistics import (
    at_or_below,
    compute_cut_points,
    compute_exact_percentiles,
)
from holdfast.operators.small_tables import join_group_stats


def compute_tier_cutoffs(
    df: DataFrame, spend: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's spend cutoffs, above which a row is Silver or Gold."""
    targets = {
        "silver_above": at_or_below(policy.SILVER_PERCENTILE),
        "gold_above": at_or_below(policy.GOLD_PERCENTILE),
    }
    return compute_cut_points(df, spend, targets, by).drop("n")


def with_tier(
    df: DataFrame, spend: Column, by: Sequence[str] = (), name: str = "member_tier"
) -> DataFrame:
    """Add each row's tier based on its group's non-null spend. Scans the input three times."""
    tier = spend_tier(spend, F.col("silver_above"), F.col("gold_above"))
    return join_group_stats(df, compute_tier_cutoffs(df, spend, by), by).select(
        *df.columns, tier.alias(name)
    )


def compare_tiers(members: DataFrame) -> DataFrame:
    """Compare each member's stored tier with the tier recomputed from current spend."""
    return with_tier(
        members, finite_or_null("monetary_annual"), name="new_tier"
    ).select(
        "member_no",
        F.col("member_tier").alias("old_tier"),
        "new_tier",
        as_indicator(F.col("member_tier") != F.col("new_tier")).alias("changed"),
    )


def compute_spend_percentiles(
    members: DataFrame, dimensions: Sequence[str] = ("visit_frequency", "member_tier")
) -> DataFrame:
    """Compute the median and 85th percentile of spend, overall and per dimension category."""
    unpivoted = (
        members.withColumn("all", F.lit("all"))
        .unpivot("monetary_annual", ["all", *dimensions], "dimension", "category")
        .filter(F.col("category").isNotNull())
    )
    percentiles = {"p50": policy.SILVER_PERCENTILE, "p85": policy.GOLD_PERCENTILE}
    return compute_exact_percentiles(
        unpivoted,
        finite_or_null("monetary_annual"),
        percentiles,
        ["dimension", "category"],
    ).withColumnRenamed("n", "members")
