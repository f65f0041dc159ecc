"""Select retention campaign audiences and estimate their revenue impact.

``candidates`` are members with a churn probability and the flags added by ``with_eligibility``.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.dates import in_days_before
from holdfast.functions.members import fee_revenue, is_at_risk, is_at_risk_high_value
from holdfast.functions.numeric import finite_or_null, as_indicator
from holdfast.operators.order_statistics import at_or_above, find_values_at_ranks
from holdfast.operators.small_tables import broadcast_if_small
from holdfast.operators.thresholds import count_by_threshold
from holdfast.policy import ANNUAL_FEE, CAMPAIGNS, Campaign


def with_eligibility(
    members: DataFrame, campaigns: Sequence[Campaign] = CAMPAIGNS
) -> DataFrame:
    """Add a boolean ``in_<key>`` per campaign indicating whether the member qualifies if at risk.

    The VIP spend cutoff is computed over all members, regardless of score or stored tier.
    """
    spend = finite_or_null("monetary_annual")
    cutoff = find_values_at_ranks(
        members, spend, [at_or_above(policy.VIP_PERCENTILE)]
    ).first()
    flags = {f"in_{c.key}": F.expr(c.eligible).eqNullSafe(True) for c in campaigns}
    return (
        members.withColumn(
            "is_top_spender", spend >= F.lit(cutoff.value if cutoff else None)
        )
        .withColumns(flags)
        .drop("is_top_spender")
    )


def filter_at_risk_high_value(scored: DataFrame) -> DataFrame:
    """Return the members in high-value tiers who are predicted to churn."""
    return scored.filter(is_at_risk_high_value()).select(
        "member_no", "member_id", "member_tier", "monetary_annual", "churn_probability"
    )


def _explode_campaigns(
    campaigns: Sequence[Campaign],
    build_columns: Callable[[Campaign], dict[str, Column]],
) -> Column:
    """Explode a row into one per ``campaign``, with ``priority`` and campaign-specific columns."""
    structs = [
        F.struct(
            F.lit(campaign.key).alias("campaign"),
            F.lit(priority).alias("priority"),
            *[col.alias(name) for name, col in build_columns(campaign).items()],
        )
        for priority, campaign in enumerate(campaigns, start=1)
    ]
    return F.inline(F.array(structs))


def audience_members(
    candidates: DataFrame, campaigns: Sequence[Campaign] = CAMPAIGNS
) -> DataFrame:
    """Return one row per at-risk member and ``campaign`` that they qualify for."""
    membership = _explode_campaigns(
        campaigns, lambda c: {"qualifies": F.col(f"in_{c.key}")}
    )
    return (
        candidates.filter(is_at_risk())
        .select(*candidates.columns, membership)
        .filter("qualifies")
        .drop("qualifies")
    )


def audience_size(campaign: Campaign) -> Column:
    """Return an aggregate expression that counts a campaign's audience."""
    return F.count_if(is_at_risk() & F.col(f"in_{campaign.key}"))


def estimate_campaign_impacts(
    candidates: DataFrame,
    campaigns: Sequence[Campaign] = CAMPAIGNS,
    fee: float = ANNUAL_FEE,
) -> DataFrame:
    """Return each campaign's labels, audience size and estimated revenue, even when zero."""
    audience_sizes = candidates.agg(*[audience_size(c).alias(c.key) for c in campaigns])

    def build_impact_columns(campaign: Campaign) -> dict[str, Column]:
        return {
            "action": F.lit(campaign.action),
            "target_segment": F.lit(campaign.target_segment),
            "target_count": F.col(campaign.key),
            "rationale": F.lit(campaign.rationale),
            "est_revenue_impact": fee_revenue(F.col(campaign.key), campaign.rate, fee),
        }

    return audience_sizes.select(_explode_campaigns(campaigns, build_impact_columns))


def estimate_impacts_by_threshold(
    candidates: DataFrame,
    campaigns: Sequence[Campaign] = CAMPAIGNS,
    fee: float = ANNUAL_FEE,
) -> DataFrame:
    """Return each campaign's audience size and estimated revenue at each candidate threshold."""
    audience_filters = {c.key: F.col(f"in_{c.key}") for c in campaigns}

    def build_impact_columns(campaign: Campaign) -> dict[str, Column]:
        size = F.col(campaign.key)
        return {
            "target_count": size,
            "est_revenue_impact": fee_revenue(size, campaign.rate, fee),
        }

    return (
        count_by_threshold(candidates, audience_filters)
        .select("threshold_pct", _explode_campaigns(campaigns, build_impact_columns))
        .select("campaign", "threshold_pct", "target_count", "est_revenue_impact")
    )


def compute_audience_overlap(
    candidates: DataFrame,
    campaigns: Sequence[Campaign] = CAMPAIGNS,
    fee: float = ANNUAL_FEE,
) -> DataFrame:
    """Count at-risk members for each combination of audiences.

    ``summed_impact`` counts a member in every campaign they qualify for, as the total opportunity
    does; ``single_impact`` counts them only in the most effective one.
    """
    flags = [as_indicator(F.col(f"in_{c.key}")).alias(f"in_{c.key}") for c in campaigns]
    rates = [F.col(f"in_{c.key}") * c.rate for c in campaigns]
    return (
        candidates.filter(is_at_risk())
        .groupBy(*flags)
        .agg(F.count("*").alias("members"))
        .withColumn("summed_impact", F.col("members") * sum(rates) * fee)
        .withColumn(
            "single_impact", F.col("members") * F.array_max(F.array(rates)) * fee
        )
    )


def select_next_offers(
    audiences: DataFrame,
    contacts: DataFrame,
    as_of: date,
    cooldown_days: int = policy.OFFER_DAYS,
) -> DataFrame:
    """Select each member's top-priority campaign that has not targeted them in ``cooldown_days``.

    ``audiences`` is the output of ``audience_members``.
    """
    recent_contacts = contacts.filter(in_days_before("sent_at", as_of, cooldown_days))
    join_keys = ["member_no", "campaign"]
    return (
        audiences.join(recent_contacts.select(*join_keys).distinct(), join_keys, "anti")
        .groupBy("member_no")
        .agg(
            F.min_by("campaign", "priority").alias("campaign"),
            F.count("*").cast("int").alias("open_campaigns"),
            F.max("churn_probability").alias("churn_probability"),
        )
    )


def build_outreach_list(
    scored: DataFrame, accounts: DataFrame, stores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's top ``top_n`` at-risk members by expected spend at risk.

    Spark applies the window limit within each task before the shuffle, so even a very large store
    shuffles only a few rows per task.
    """
    store_window = Window.partitionBy("store_no").orderBy(
        F.desc("spend_at_risk"), "member_no"
    )
    return (
        scored.filter(is_at_risk() & (F.col("monetary_annual") > 0))
        .withColumn(
            "spend_at_risk", F.col("churn_probability") * F.col("monetary_annual")
        )
        .join(
            accounts.select("member_no", F.col("home_store_no").alias("store_no")),
            "member_no",
        )
        .withColumn("place", F.row_number().over(store_window))
        .filter(F.col("place") <= top_n)
        .join(broadcast_if_small(stores.select("store_no", "store_name")), "store_no")
        .select(
            "store_no", "place", "store_name", "member_no", "member_id", "spend_at_risk"
        )
    )
