"""Revenue at risk and recovery estimates for scored members."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.members import (
    fee_revenue,
    is_at_risk,
    is_at_risk_high_value,
    recovery_revenue,
)
from holdfast.functions.numeric import total
from holdfast.operators.audiences import audience_size
from holdfast.operators.evaluation import unpivot_metrics
from holdfast.operators.small_tables import broadcast_if_small


def _recovery_aggregates(retained_value: float, win_back_rate: float) -> list[Column]:
    """Return aggregates for the at-risk high-value member count and expected win-back revenue."""
    member_count = F.count_if(is_at_risk_high_value())
    return [
        member_count.alias("at_risk_high_value"),
        recovery_revenue(member_count, retained_value, win_back_rate).alias(
            "revenue_opportunity"
        ),
    ]


def build_recovery_report(scored: DataFrame) -> DataFrame:
    """Build the revenue section of the model report."""
    metrics = scored.agg(
        *_recovery_aggregates(policy.RETAINED_VALUE, policy.WIN_BACK_RATE)
    )
    return unpivot_metrics(
        metrics, {"revenue": {name: F.col(name) for name in metrics.columns}}
    )


def estimate_revenue_opportunities(
    candidates: DataFrame,
    retained_value: float = policy.RETAINED_VALUE,
    win_back_rate: float = policy.WIN_BACK_RATE,
    campaigns: Sequence[policy.Campaign] = policy.CAMPAIGNS,
) -> DataFrame:
    """Return one row with the win-back opportunity and the total impact of all campaigns.

    A member is counted in every audience they belong to.
    """
    impacts = [
        fee_revenue(audience_size(campaign), campaign.rate) for campaign in campaigns
    ]
    return candidates.agg(
        *_recovery_aggregates(retained_value, win_back_rate),
        sum(impacts).alias("campaign_opportunity")
    )


def _rollup_level() -> Column:
    return (
        F.when(F.grouping("region_name") == 1, "total")
        .when(F.grouping("store_no") == 1, "region")
        .otherwise("store")
    )


def compute_risk_by_store(
    scored: DataFrame,
    accounts: DataFrame,
    stores: DataFrame,
    fee: float = policy.ANNUAL_FEE,
) -> DataFrame:
    """Roll up expected fee loss and recovery opportunity by home store, region and overall.

    Members with no matching store are grouped under a null store, so every level includes all
    members.
    """
    store_stats = (
        scored.join(accounts.select("member_no", "home_store_no"), "member_no", "left")
        .groupBy("home_store_no")
        .agg(
            F.count("*").alias("members"),
            F.count_if(is_at_risk()).alias("at_risk"),
            F.count_if(is_at_risk_high_value()).alias("high_value"),
            total("churn_probability").alias("expected_losses"),
        )
    )
    return (
        store_stats.join(
            broadcast_if_small(stores),
            F.col("home_store_no") == F.col("store_no"),
            "left",
        )
        .rollup("region_name", "store_no")
        .agg(
            _rollup_level().alias("level"),
            F.sum("members").alias("members"),
            F.sum("at_risk").alias("at_risk"),
            (F.sum("expected_losses") * fee).alias("expected_fee_loss"),
            recovery_revenue(F.sum("high_value")).alias("revenue_opportunity"),
        )
        .select(
            "level",
            "region_name",
            "store_no",
            "members",
            "at_risk",
            "expected_fee_loss",
            "revenue_opportunity",
        )
    )
