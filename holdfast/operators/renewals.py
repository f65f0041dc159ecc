"""Renewal outcomes, point-in-time profiles, survival curves and the membership roll-forward."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.dates import month_start
from holdfast.functions.numeric import as_indicator, total
from holdfast.operators.receipts import aggregate_activity, get_distinct_member_receipts
from holdfast.operators.time_joins import range_join_lookback
from holdfast.runtime import materialize


def get_renewal_outcomes(bills: DataFrame) -> DataFrame:
    """Return one row per member and due date, with ``churned`` set to 1 if no bill was paid."""
    return bills.groupBy("member_no", "due_date").agg(
        as_indicator(F.count("paid_date") == 0).alias("churned")
    )


def build_profiles_at_renewal(
    renewals: DataFrame, purchases: DataFrame, lookback_days: int = policy.LOOKBACK_DAYS
) -> DataFrame:
    """Compute member metrics per renewal from purchases before its due date, to avoid leakage."""
    daily_activity = aggregate_activity(
        get_distinct_member_receipts(purchases), "member_no", "purchase_date"
    )
    days_before_due = F.datediff("due_date", "purchase_date")
    return (
        range_join_lookback(
            renewals, "due_date", daily_activity, "purchase_date", lookback_days
        )
        .groupBy("member_no", "due_date")
        .agg(
            F.min(days_before_due).alias("recency_days"),
            total("visits").cast("int").alias("frequency_annual"),
            total("visits", where=days_before_due <= 90)
            .cast("int")
            .alias("visits_last_90"),
            (total("spend_cents") / 100).alias("monetary_annual"),
            F.max("churned").alias("churned"),
        )
    )


def compute_survival_by_card(renewals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the renewal rate and cumulative survival by card status and membership year."""
    membership_year = F.year("due_date") - F.year("join_date")
    yearly_rates = (
        renewals.join(
            accounts.filter(F.col("has_credit_card").isNotNull()), "member_no"
        )
        .filter(membership_year >= 1)
        .groupBy("has_credit_card", membership_year.alias("membership_year"))
        .agg(F.count("*").alias("renewals"), F.sum("churned").alias("lost"))
        .withColumn("renewal_rate", 1 - F.col("lost") / F.col("renewals"))
    )
    cumulative_window = Window.partitionBy("has_credit_card").orderBy("membership_year")
    return yearly_rates.withColumn(
        "survival", F.product("renewal_rate").over(cumulative_window)
    )


def compute_roll_forward(renewals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the monthly membership roll-forward, from the first post-join renewal to the last.

    A member is active from joining until a renewal goes unpaid, and is reactivated once one is
    paid. Only status changes are counted; the balances are running totals over the months.
    """
    dated_accounts = accounts.filter(F.col("join_date").isNotNull())
    month_end_status = (
        renewals.join(dated_accounts, "member_no")
        .filter(F.col("due_date") > F.col("join_date"))
        .groupBy("member_no", month_start("due_date").alias("report_month"))
        .agg(F.max_by("churned", "due_date").alias("churned"))
    )
    member_window = Window.partitionBy("member_no").orderBy("report_month")
    previous_churned = F.lag("churned", default=0).over(member_window)
    status_change = F.col("step")
    monthly_changes = materialize(
        month_end_status.withColumn("step", F.col("churned") - previous_churned)
        .groupBy("report_month")
        .agg(
            F.count_if(status_change > 0).alias("lost"),
            F.count_if(status_change < 0).alias("returned"),
        )
    )
    month_range = F.sequence(
        F.min("report_month"), F.max("report_month"), F.expr("INTERVAL 1 MONTH")
    )
    month_spine = monthly_changes.agg(month_range.alias("span")).select(
        F.explode("span").alias("report_month"), F.lit(True).alias("is_reported")
    )
    monthly_signups = dated_accounts.groupBy(
        month_start("join_date").alias("report_month")
    ).agg(F.count("*").alias("joined"))
    net_change = F.col("joined") - F.col("lost") + F.col("returned")
    return (
        month_spine.join(monthly_changes, "report_month", "left")
        .join(monthly_signups, "report_month", "full")
        .fillna(0)
        .withColumn("closing", F.sum(net_change).over(Window.orderBy("report_month")))
        .withColumn("opening", F.col("closing") - net_change)
        .filter("is_reported")
        .select("report_month", "opening", "joined", "lost", "returned", "closing")
        .withColumn("churn_rate", F.try_divide("lost", "opening"))
    )
