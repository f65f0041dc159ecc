"""Jobs for campaign targeting, revenue-at-risk estimation and campaign measurement.

Jobs read scores from the score log, or from the ``score_members`` output if ``scored_csv`` is set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.numeric import total
from holdfast.models.uplift import UpliftModel
from holdfast.operators import audiences, campaign_costs, campaign_effects, revenue, rfm
from holdfast.operators.splits import with_holdout
from holdfast.operators.validation import SCORING_COLUMNS, filter_complete_members
from holdfast.plans import inputs
from holdfast.runtime import materialize, resolve_output_dir
from holdfast.sources import files
from holdfast.sources.csv_tables import store_report, write_csv
from holdfast.sources.tables import read_table

PLANNING_DATE = date(2024, 12, 1)
BUDGET_CENTS_PER_MEMBER = 30


def _load_targeted_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts = read_table(spark, data_dir, "campaign_contacts")
    return campaign_effects.get_targeted_renewals(
        inputs.renewals(spark, data_dir), contacts
    )


def at_risk_high_value(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """List the Gold and Silver members who are predicted to churn."""
    return audiences.filter_at_risk_high_value(
        inputs.scored(spark, data_dir, scored_csv)
    )


def write_audiences(candidates: DataFrame, folder: str) -> DataFrame:
    """Write one CSV directory per campaign under ``audiences``, and return the combined rows."""
    columns = ("campaign", "member_no", "priority", "member_id", "churn_probability")
    all_audiences = materialize(audiences.audience_members(candidates).select(*columns))
    for campaign in policy.CAMPAIGNS:
        audience = all_audiences.filter(F.col("campaign") == campaign.key)
        write_csv(audience, files.join(folder, "audiences", campaign.key))
    return all_audiences


def campaign_audiences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scored_csv: str | None = None,
) -> DataFrame:
    """Export each campaign's at-risk members to a CSV directory under ``audiences``."""
    candidates = inputs.load_candidates(spark, data_dir, scored_csv)
    return write_audiences(candidates, resolve_output_dir(spark, output_dir))


def campaign_budget_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget_cents: int | None = None,
    on: date = PLANNING_DATE,
    scored_csv: str | None = None,
) -> DataFrame:
    """Select contacts by expected revenue per dollar of cost until the budget is spent.

    The budget defaults to 30 cents per member, and prices are as of the planning date ``on``.
    Writes ``contact_plan`` and the ``plan_by_campaign`` and ``budget_left`` reports.
    """
    candidates = inputs.load_candidates(spark, data_dir, scored_csv)
    if budget_cents is None:
        members = candidates if scored_csv else inputs.members(spark, data_dir)
        budget_cents = BUDGET_CENTS_PER_MEMBER * members.count()
    offers = audiences.audience_members(candidates)
    costs = read_table(spark, data_dir, "campaign_costs")
    plan = campaign_costs.allocate_budget(offers, costs, budget_cents, on)
    remaining_budget = plan.agg(
        F.lit(budget_cents).alias("budget_cents"),
        (budget_cents - total("cost_cents")).alias("left_cents"),
    )
    folder = resolve_output_dir(spark, output_dir)
    write_csv(plan, files.join(folder, "contact_plan"))
    store_report(
        campaign_costs.summarize_budget_plan(plan), folder, "plan_by_campaign", log=True
    )
    store_report(remaining_budget, folder, "budget_left", log=True)
    return plan


def revenue_recovery(
    spark: SparkSession,
    data_dir: str,
    retained_value: float = policy.RETAINED_VALUE,
    win_back_rate: float = policy.WIN_BACK_RATE,
    scored_csv: str | None = None,
) -> DataFrame:
    """Estimate revenue from winning back high-value members and from running all campaigns."""
    candidates = inputs.load_candidates(spark, data_dir, scored_csv)
    return revenue.estimate_revenue_opportunities(
        candidates, retained_value, win_back_rate
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Compute audience overlap and how much of the revenue opportunity is double-counted."""
    return audiences.compute_audience_overlap(
        inputs.load_candidates(spark, data_dir, scored_csv)
    )


def threshold_revenue_scenarios(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Estimate each campaign's audience size and revenue across decision thresholds."""
    return audiences.estimate_impacts_by_threshold(
        inputs.load_candidates(spark, data_dir, scored_csv)
    )


def next_campaign_per_member(
    spark: SparkSession,
    data_dir: str,
    on: date = PLANNING_DATE,
    scored_csv: str | None = None,
) -> DataFrame:
    """Select the highest-priority campaign for each at-risk member, excluding recent offers."""
    return audiences.select_next_offers(
        audiences.audience_members(inputs.load_candidates(spark, data_dir, scored_csv)),
        read_table(spark, data_dir, "campaign_contacts"),
        on,
    )


def store_outreach_list(
    spark: SparkSession,
    data_dir: str,
    per_store: int = 10,
    scored_csv: str | None = None,
) -> DataFrame:
    """List each store's top at-risk members by spend at risk, for phone outreach."""
    return audiences.build_outreach_list(
        inputs.scored(spark, data_dir, scored_csv),
        read_table(spark, data_dir, "member_accounts"),
        read_table(spark, data_dir, "stores"),
        per_store,
    )


def revenue_at_risk_by_store(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Roll up expected fee loss and recovery opportunity by home store and region."""
    return revenue.compute_risk_by_store(
        inputs.scored(spark, data_dir, scored_csv),
        read_table(spark, data_dir, "member_accounts"),
        read_table(spark, data_dir, "stores"),
    )


def campaign_win_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each campaign's win-back rate against its controls, to replace the assumed rate."""
    return campaign_effects.compute_win_back(
        _load_targeted_renewals(spark, data_dir), "campaign"
    )


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's ROI from its measured recovered revenue and offer costs."""
    return campaign_costs.compute_campaign_roi(
        read_table(spark, data_dir, "campaign_contacts"),
        read_table(spark, data_dir, "campaign_costs"),
        campaign_win_back(spark, data_dir),
    )


def measured_campaign_impact(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Recompute dashboard revenue estimates with measured instead of assumed win-back rates."""
    impacts = audiences.estimate_campaign_impacts(
        inputs.load_candidates(spark, data_dir, scored_csv)
    )
    return campaign_effects.compute_measured_impacts(
        impacts, _load_targeted_renewals(spark, data_dir)
    )


def campaign_spend_response(
    spark: SparkSession, data_dir: str, period_days: int = 30
) -> DataFrame:
    """Compare visits and spend before and after a contact, for treatment and control groups."""
    return campaign_effects.compute_spend_response(
        read_table(spark, data_dir, "campaign_contacts"),
        read_table(spark, data_dir, "purchases"),
        period_days,
    )


def campaign_uplift_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how much each campaign would reduce each member's churn probability.

    Features come from the snapshot, which predates the offers, and labels from the renewal bills.
    20% of the targeted members are held out of training for the ``uplift_check`` report.
    """
    scorable = filter_complete_members(inputs.members(spark, data_dir), SCORING_COLUMNS)
    members = rfm.with_rfm_scores(scorable.select(*SCORING_COLUMNS))
    targeted = materialize(
        _load_targeted_renewals(spark, data_dir).join(members, "member_no")
    )
    # Split by member rather than by renewal to avoid leakage between the training and holdout sets.
    labels = targeted.groupBy("member_no").agg(F.max("churned").alias("churned"))
    split_df = materialize(
        targeted.join(with_holdout(labels).drop("churned"), "member_no")
    )

    model = UpliftModel.fit(split_df.filter(F.col("is_holdout") == 0))
    holdout_report = model.check(split_df.filter(F.col("is_holdout") == 1))
    store_report(
        holdout_report, resolve_output_dir(spark, output_dir), "uplift_check", log=True
    )
    return model.recommend(members)
