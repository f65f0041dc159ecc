"""Measure campaign effects by comparing treated members with the control group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.dates import to_store_date, day_bucket, days
from holdfast.functions.members import fee_revenue
from holdfast.functions.numeric import total
from holdfast.operators.time_joins import range_join_lookback, sum_prior_events
from holdfast.runtime import materialize


def get_targeted_renewals(
    renewals: DataFrame, contacts: DataFrame, offer_days: int = policy.OFFER_DAYS
) -> DataFrame:
    """Return one row per renewal and campaign that targeted the member in the prior ``offer_days``.

    ``is_treated`` is 1 if any of those offers was actually sent.
    """
    contacts_by_day = contacts.groupBy(
        "member_no", "campaign", to_store_date("sent_at").alias("sent_on")
    )
    offers = contacts_by_day.agg(F.min("is_control").alias("is_control"))
    return (
        range_join_lookback(renewals, "due_date", offers, "sent_on", offer_days)
        .filter(F.col("sent_on").isNotNull())
        .groupBy("campaign", *renewals.columns)
        .agg((1 - F.min("is_control")).alias("is_treated"))
    )


def compute_win_back(
    targeted: DataFrame, *by: str, fee: float = policy.ANNUAL_FEE
) -> DataFrame:
    """Compute the win-back rate (share of churn prevented) and recovered revenue per group."""
    is_treated = F.col("is_treated") == 1
    treated_churn = F.col("treated_churn")
    control_churn = F.col("control_churn")
    return (
        targeted.groupBy(*by)
        .agg(
            F.count_if(is_treated).alias("treated"),
            F.count_if(~is_treated).alias("controls"),
            F.avg(F.when(is_treated, F.col("churned"))).alias("treated_churn"),
            F.avg(F.when(~is_treated, F.col("churned"))).alias("control_churn"),
        )
        .withColumn("win_back_rate", 1 - F.try_divide(treated_churn, control_churn))
        .withColumn(
            "recovered_revenue",
            F.col("treated") * (control_churn - treated_churn) * fee,
        )
    )


def compute_measured_impacts(impacts: DataFrame, targeted: DataFrame) -> DataFrame:
    """Compare each campaign's estimated revenue with the revenue at its measured win-back rate."""
    rate = F.col("win_back_rate")
    return impacts.join(
        compute_win_back(targeted, "campaign"), "campaign", "left"
    ).select(
        "campaign",
        "target_count",
        F.coalesce("controls", F.lit(0)).alias("controls"),
        rate,
        "est_revenue_impact",
        fee_revenue(F.col("target_count"), rate).alias("measured_revenue_impact"),
    )


def compute_spend_response(
    contacts: DataFrame, purchases: DataFrame, period_days: int = 30
) -> DataFrame:
    """Compute mean visits and spend in dollars for the periods before and after each contact.

    A period's total is the difference between the member's running totals at its boundaries, which
    avoids a range join of contacts to receipts. Receipts far from any contact would cancel out of
    these differences, so they are filtered out first.
    """
    group_cols = ["campaign", "is_control"]
    sent_at = F.col("sent_at")
    period = days(period_days)
    valid_contacts = contacts.filter(sent_at.isNotNull()).distinct()
    buckets = F.sequence(
        day_bucket(sent_at - period, period_days),
        day_bucket(sent_at + period, period_days),
    )
    # AQE splits the skewed join partitions of a hot member only if neither side is an aggregate.
    contact_buckets = materialize(
        valid_contacts.select("member_no", F.explode(buckets).alias("block")).distinct()
    )
    receipts = materialize(
        purchases.withColumn("block", day_bucket("bought_at", period_days))
        .join(contact_buckets, ["member_no", "block"], "semi")
        .select(
            "receipt_id",
            "member_no",
            F.col("bought_at").alias("moment"),
            "amount_cents",
        )
        .distinct()
    ).withColumn("visits", F.lit(1))
    boundaries = valid_contacts.withColumn(
        "edge", F.explode(F.lit([-1, 0, 1]))
    ).withColumn("moment", sent_at + F.col("edge") * period)
    running_totals = sum_prior_events(
        boundaries, receipts, ["visits", "amount_cents"], [*group_cols, "edge"]
    )

    def mean_per_contact(value_col: str, start_edge: int) -> Column:
        edge_totals = [
            total(value_col, where=F.col("edge") == edge)
            for edge in (start_edge, start_edge + 1)
        ]
        return (edge_totals[1] - edge_totals[0]).cast("double") / F.col("contacts")

    return (
        running_totals.join(
            valid_contacts.groupBy(*group_cols).agg(F.count("*").alias("contacts")),
            group_cols,
        )
        .groupBy(*group_cols, "contacts")
        .agg(
            mean_per_contact("visits", -1).alias("visits_before"),
            mean_per_contact("visits", 0).alias("visits_after"),
            (mean_per_contact("amount_cents", -1) / 100).alias("spend_before"),
            (mean_per_contact("amount_cents", 0) / 100).alias("spend_after"),
        )
    )
