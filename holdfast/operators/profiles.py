"""Member profiles computed from receipts: recency, frequency, spend, visit band and tier."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.dates import in_days_before
from holdfast.functions.members import member_id_of, visit_band
from holdfast.functions.numeric import as_indicator, round_half_even
from holdfast.operators.receipts import (
    aggregate_activity,
    merge_activity,
    get_distinct_member_receipts,
)
from holdfast.operators.tiers import with_tier
from holdfast.runtime import materialize
from holdfast.schemas import MEMBERS_SCHEMA


def profile_columns(as_of: Column) -> list[Column]:
    """Return the RFM and visit band columns, derived from a member's activity before ``as_of``."""
    return [
        F.datediff(as_of, "last_purchase_date").alias("recency_days"),
        F.col("visits").cast("int").alias("frequency_annual"),
        (F.col("spend_cents") / 100).alias("monetary_annual"),
        visit_band("visits").alias("visit_frequency"),
    ]


def build_churn_labels(bills: DataFrame, as_of: date) -> DataFrame:
    """Label members with bills due in the year from ``as_of``: ``churned`` is 1 if none is paid."""
    due_date = F.col("due_date")
    return (
        bills.filter(
            (due_date >= F.lit(as_of)) & (due_date < F.add_months(F.lit(as_of), 12))
        )
        .groupBy("member_no")
        .agg(as_indicator(F.count("paid_date") == 0).alias("churned"))
    )


def build_member_table(
    accounts: DataFrame,
    purchases: DataFrame,
    bills: DataFrame,
    as_of: date,
    lookback_days: int = policy.LOOKBACK_DAYS,
) -> DataFrame:
    """Build profiles and churn labels for accounts with purchases in the lookback window.

    Profiles use activity before ``as_of``; labels use bills due in the following year.
    """
    recent_purchases = purchases.filter(
        in_days_before("bought_at", as_of, lookback_days)
    )
    cents_per_visit = round_half_even(F.col("spend_cents") / F.col("visits"))
    members = (
        aggregate_activity(get_distinct_member_receipts(recent_purchases), "member_no")
        .join(accounts, "member_no")
        .join(build_churn_labels(bills, as_of), "member_no", "left")
        .select(
            "member_no",
            "join_date",
            "has_credit_card",
            "churned",
            *profile_columns(F.lit(as_of)),
            (cents_per_visit / 100).alias("avg_transaction_value"),
        )
    )
    return (
        with_tier(materialize(members), F.col("monetary_annual"))
        .withColumn("member_id", member_id_of("member_no"))
        .select(*MEMBERS_SCHEMA.names)
    )


def build_snapshots(
    accounts: DataFrame,
    purchases: DataFrame,
    as_of_dates: Sequence[date],
    lookback_days: int = policy.LOOKBACK_DAYS,
) -> DataFrame:
    """Build the profile and tier of each account with purchases at each as-of date, in one scan.

    The lookback window boundaries split the date range into periods. Receipts are pre-aggregated
    per member and period, and only those aggregates are replicated for each applicable as-of date.
    """
    dates = sorted(set(as_of_dates))
    span_days = (dates[-1] - dates[0]).days + lookback_days
    receipts = get_distinct_member_receipts(
        purchases.filter(in_days_before("bought_at", dates[-1], span_days))
    )

    boundaries = sorted(
        {*dates, *(day - timedelta(days=lookback_days) for day in dates)}, reverse=True
    )
    period_start = F.coalesce(
        *[
            F.when(F.col("purchase_date") >= boundary, F.lit(boundary))
            for boundary in boundaries
        ]
    )
    period_activity = aggregate_activity(
        receipts, "member_no", period_start.alias("period")
    )
    lookback_activity = (
        period_activity.repartition("member_no")
        .join(accounts, "member_no", "semi")
        .withColumn("as_of", F.explode(F.lit(dates)))
        .filter(F.datediff("as_of", "period").between(1, lookback_days))
    )
    profiles = merge_activity(lookback_activity, "as_of", "member_no").select(
        "as_of", "member_no", *profile_columns(F.col("as_of"))
    )
    return with_tier(materialize(profiles), F.col("monetary_annual"), by=["as_of"])
