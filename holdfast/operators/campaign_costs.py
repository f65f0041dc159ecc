"""Look up offer costs, allocate campaign budgets and compute the ROI of past campaigns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import to_store_date
from holdfast.functions.numeric import total
from holdfast.operators.ranking import with_running_totals
from holdfast.operators.small_tables import broadcast_if_small
from holdfast.policy import ANNUAL_FEE, CAMPAIGNS, Campaign


def with_effective_cost(df: DataFrame, costs: DataFrame, date_col: Column) -> DataFrame:
    """Add the ``cost_cents`` in effect for each row's campaign as of ``date_col``.

    The cost is null before the campaign's first price. If several prices share a ``valid_from``
    date, the last one entered (highest ``cost_id``) is used.
    """
    campaign_window = Window.partitionBy("campaign").orderBy("valid_from", "cost_id")
    cost_periods = costs.select(
        F.col("campaign").alias("priced_campaign"),
        "cost_cents",
        "valid_from",
        F.lead("valid_from").over(campaign_window).alias("valid_until"),
    )
    join_condition = [
        F.col("campaign") == F.col("priced_campaign"),
        date_col >= F.col("valid_from"),
        F.col("valid_until").isNull() | (date_col < F.col("valid_until")),
    ]
    joined_df = df.join(broadcast_if_small(cost_periods), join_condition, "left")
    return joined_df.select(*df.columns, "cost_cents")


def allocate_budget(
    offers: DataFrame,
    costs: DataFrame,
    budget_cents: int,
    as_of: date,
    campaigns: Sequence[Campaign] = CAMPAIGNS,
    fee: float = ANNUAL_FEE,
) -> DataFrame:
    """Select each member's best offer, in descending ``payback`` order, up to the budget.

    ``offers`` is the output of ``audience_members``. ``payback`` is the expected revenue per
    dollar of cost and must be greater than 1.
    """
    rate = F.coalesce(*[F.when(F.col("campaign") == c.key, c.rate) for c in campaigns])
    offer_cols = (
        "campaign",
        "churn_probability",
        "expected_revenue",
        "cost_cents",
        "payback",
    )
    best_offers = (
        with_effective_cost(offers, costs, F.lit(as_of))
        .withColumn("expected_revenue", F.col("churn_probability") * rate * fee)
        .withColumn(
            "payback", F.try_divide(F.col("expected_revenue") * 100, "cost_cents")
        )
        .filter(F.col("payback") > 1)
        .groupBy("member_no")
        .agg(
            F.max_by(
                F.struct(*offer_cols), F.struct("payback", -F.col("priority"))
            ).alias("offer")
        )
        .select("member_no", "offer.*", F.lit(1).alias("offers"))
    )
    ranked_offers = with_running_totals(
        best_offers, ["offers", "cost_cents"], [F.desc("payback"), "member_no"]
    )
    return ranked_offers.filter(F.col("running_cost_cents") <= budget_cents).select(
        "member_no",
        "campaign",
        F.col("running_offers").alias("place"),
        *offer_cols[1:],
        F.col("running_cost_cents").alias("spent_cents"),
    )


def summarize_budget_plan(plan: DataFrame) -> DataFrame:
    """Aggregate contacts, cost and expected revenue by campaign for an ``allocate_budget`` plan."""
    return plan.groupBy("campaign").agg(
        F.count("*").alias("contacts"),
        F.sum("cost_cents").alias("cost_cents"),
        F.sum("expected_revenue").alias("expected_revenue"),
    )


def compute_campaign_roi(
    contacts: DataFrame, costs: DataFrame, win_back: DataFrame
) -> DataFrame:
    """Compute each campaign's ROI from its offer costs and ``recovered_revenue``.

    ``win_back`` is the output of ``compute_win_back``, grouped by campaign.
    """
    daily_offers = (
        contacts.select(
            "contact_id",
            "campaign",
            "is_control",
            to_store_date("sent_at").alias("sent_on"),
        )
        .distinct()
        .groupBy("campaign", "sent_on")
        .agg(F.count_if(F.col("is_control") == 0).alias("offers"))
    )
    cost_dollars = F.col("cost_cents") / 100
    return (
        with_effective_cost(daily_offers, costs, F.col("sent_on"))
        .groupBy("campaign")
        .agg(
            F.sum("offers").alias("offers"),
            total("offers", where=F.col("cost_cents").isNull()).alias("unpriced"),
            total(F.col("offers") * F.col("cost_cents")).alias("cost_cents"),
        )
        .join(win_back.select("campaign", "recovered_revenue"), "campaign", "left")
        .withColumn("net_revenue", F.col("recovered_revenue") - cost_dollars)
        .withColumn("roi", F.try_divide("net_revenue", cost_dollars))
    )
