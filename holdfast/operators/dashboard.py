"""Build the tables for the four dashboard pages from scored members with finite numeric values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.formatting import format_percent, format_whole_number
from holdfast.functions.members import fee_revenue, is_at_risk
from holdfast.functions.numeric import as_indicator, round_half_even
from holdfast.operators.audiences import estimate_campaign_impacts
from holdfast.operators.evaluation import is_correct
from holdfast.operators.small_tables import with_row_number
from holdfast.policy import CAMPAIGNS, Campaign


def compute_kpis(scored: DataFrame) -> DataFrame:
    """Return one row with member, churn and at-risk counts, churn rate, mean spend and accuracy.

    If an ``is_holdout`` column is present, accuracy is computed on the holdout rows only.
    """
    churn_count = F.count_if(F.col("churned") == 1)
    is_eval_row = (
        F.col("is_holdout") == 1 if "is_holdout" in scored.columns else F.lit(True)
    )
    return scored.agg(
        F.count("*").alias("members"),
        churn_count.alias("churners"),
        F.try_divide(churn_count, F.count("*")).alias("churn_rate"),
        F.count_if(is_at_risk()).alias("at_risk"),
        F.avg("monetary_annual").alias("avg_monetary"),
        F.avg(F.when(is_eval_row, as_indicator(is_correct()))).alias("accuracy"),
    )


def build_overview_page(scored: DataFrame) -> DataFrame:
    """Return the KPIs as rows of labels and formatted values."""
    # The page's labels and formats, in display order.
    metrics = {
        "Total Members": format_whole_number("members"),
        "Historical Churn Count": format_whole_number("churners"),
        "Historical Churn Rate": format_percent("churn_rate", decimals=1),
        "Predicted At-Risk Members": format_whole_number("at_risk"),
        "Avg Annual Spend ($)": format_whole_number("avg_monetary"),
        "Model Accuracy": format_percent("accuracy"),
    }
    metric_structs = [
        F.struct(F.lit(row_no), F.lit(metric), value)
        for row_no, (metric, value) in enumerate(metrics.items(), start=1)
    ]
    page_cols = F.inline(F.array(metric_structs)).alias("row_no", "metric", "value")
    return compute_kpis(scored).select(page_cols)


def compute_segment_profiles(scored: DataFrame) -> DataFrame:
    """Return each segment's member count and averages, rounded to two decimals."""
    avg_cols = {
        "churn_rate": "churned",
        "avg_recency": "recency_days",
        "avg_frequency": "frequency_annual",
        "avg_monetary": "monetary_annual",
        "credit_card_pct": "has_credit_card",
    }
    return (
        scored.filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.count("*").alias("member_count"),
            *[
                round_half_even(F.avg(column), 2).alias(name)
                for name, column in avg_cols.items()
            ],
        )
    )


def summarize_segments(scored: DataFrame) -> DataFrame:
    """Return each segment's member count, churn rate and mean spend."""
    return compute_segment_profiles(scored).select(
        "segment", F.col("member_count").alias("count"), "churn_rate", "avg_monetary"
    )


def build_segments_page(scored: DataFrame, fee: float = policy.ANNUAL_FEE) -> DataFrame:
    """Return segment profiles with fee revenue at risk, using the churn rate as displayed."""
    revenue_at_risk = fee_revenue(F.col("member_count"), F.col("churn_rate"), fee)
    page_df = compute_segment_profiles(scored).withColumn(
        "revenue_at_risk", revenue_at_risk
    )
    return with_row_number(page_df, "segment")


def compute_churn_rates(members: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the churn rate per ``dimension`` and non-null ``category`` in a single scan."""
    counts = members.groupBy(
        *[F.col(name).cast("string").alias(name) for name in dimensions]
    ).agg(F.sum("churned").alias("lost"), F.count("churned").alias("labelled"))
    return (
        counts.unpivot(["lost", "labelled"], list(dimensions), "dimension", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("dimension", "category")
        .agg(F.try_divide(F.sum("lost"), F.sum("labelled")).alias("churn_rate"))
    )


def build_churn_drivers_page(members: DataFrame) -> DataFrame:
    """Return labelled churn rates by credit card, visit frequency and tier, in long format."""
    # The page's section titles in display order, and the labels for card flags 0 and 1.
    titles = {
        "has_credit_card": "Credit Card",
        "visit_frequency": "Visit Frequency",
        "member_tier": "Member Tier",
    }
    card_label = F.when(F.col("category") == "0", "No Credit Card").otherwise(
        "Has Credit Card"
    )

    section_index = F.array_position(F.lit(list(titles)), F.col("dimension")).cast(
        "int"
    )
    is_card = F.col("dimension") == "has_credit_card"
    return with_row_number(
        compute_churn_rates(members, list(titles)), section_index, "category"
    ).select(
        "row_no",
        F.element_at(F.lit(list(titles.values())), section_index).alias("driver"),
        F.when(is_card, card_label).otherwise(F.col("category")).alias("category"),
        round_half_even(F.col("churn_rate"), 3).alias("churn_rate"),
    )


def build_recommendations_page(
    candidates: DataFrame, campaigns: Sequence[Campaign] = CAMPAIGNS
) -> DataFrame:
    """Return the campaigns numbered by priority, with audience size and estimated revenue."""
    impacts = estimate_campaign_impacts(candidates, campaigns).drop("campaign")
    return impacts.select(F.col("priority").alias("row_no"), "*")
