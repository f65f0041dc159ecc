"""Forecast each member's spend for next year from last year's purchase and billing history."""

from datetime import date

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.dates import in_days_before
from holdfast.functions.numeric import clip, as_indicator, ratio_or_zero, total
from holdfast.models.training import build_assembler, build_training_vectors
from holdfast.operators.receipts import get_distinct_member_receipts
from holdfast.operators.splits import with_holdout
from holdfast.runtime import materialize

FORECAST_DAYS = 365

_RECENT_DAYS = (45, 90, 180)
_FEATURES = (
    "monetary_annual",
    "visits",
    "recency_days",
    "missed_visits",
    "member_days",
    "has_credit_card",
    "renewed",
    "days_since_due",
    *[f"visit_share_{days}" for days in _RECENT_DAYS],
)
# The label is next year's spend as a multiple of (last year's spend + _BASE_DOLLARS), so the model
# generalizes to the largest accounts. It is clipped in training to limit the effect of outliers.
_BASE_DOLLARS = 100.0
_MAX_MULTIPLE = 20.0


def build_spend_history(
    accounts: DataFrame, purchases: DataFrame, bills: DataFrame, as_of: date
) -> DataFrame:
    """Build point-in-time features and ``next_spend`` for each member active in the prior year.

    The years before and after ``as_of`` are aggregated in a single scan of the receipts. A bill
    counts as paid only if it was paid before ``as_of``.
    """
    forecast_end = date.fromordinal(as_of.toordinal() + FORECAST_DAYS)
    in_date_range = in_days_before(
        "bought_at", forecast_end, policy.LOOKBACK_DAYS + FORECAST_DAYS
    )
    days_ago = F.datediff(F.lit(as_of), "purchase_date")
    visits = F.count_if(days_ago > 0)
    purchase_stats = (
        get_distinct_member_receipts(purchases.filter(in_date_range))
        .groupBy("member_no")
        .agg(
            (total("spend_cents", where=days_ago > 0) / 100).alias("monetary_annual"),
            (total("spend_cents", where=days_ago <= 0) / 100).alias("next_spend"),
            visits.alias("visits"),
            F.min(F.when(days_ago > 0, days_ago)).alias("recency_days"),
            *[
                ratio_or_zero(F.count_if(days_ago.between(1, days)), visits).alias(
                    f"visit_share_{days}"
                )
                for days in _RECENT_DAYS
            ],
        )
    )
    was_paid = as_indicator((F.col("paid_date") < F.lit(as_of)).eqNullSafe(True)).alias(
        "paid"
    )
    latest_bills = (
        bills.filter(F.col("due_date") < F.lit(as_of))
        .groupBy("member_no")
        .agg(F.max(F.struct("due_date", was_paid)).alias("last_bill"))
    )
    derived_features = {
        "missed_visits": F.col("recency_days") * F.col("visits") / policy.LOOKBACK_DAYS,
        "member_days": F.datediff(F.lit(as_of), "join_date"),
        "renewed": F.col("last_bill.paid"),
        "days_since_due": F.datediff(F.lit(as_of), "last_bill.due_date"),
    }
    return (
        purchase_stats.filter(F.col("visits") > 0)
        .join(accounts, "member_no")
        .join(latest_bills, "member_no", "left")
        .withColumns(derived_features)
        .select("member_no", "next_spend", *_FEATURES)
        .fillna(-1)
    )


def fit_and_forecast(
    history: DataFrame, num_trees: int = 60, max_depth: int = 7
) -> DataFrame:
    """Fit a random forest on the output of ``build_spend_history`` and add ``expected_spend``.

    A random 20% of the rows are held out from training.
    """
    single_class_df = materialize(history).withColumn("churned", F.lit(0))
    base_spend = F.greatest("monetary_annual", F.lit(0.0)) + _BASE_DOLLARS
    spend_multiple = clip(F.col("next_spend") / base_spend, 0.0, _MAX_MULTIPLE)
    df = with_holdout(single_class_df).withColumn("label", spend_multiple)
    train_df = df.filter(F.col("is_holdout") == 0)
    if train_df.isEmpty():
        forecast = F.greatest("monetary_annual", F.lit(0.0))
    else:
        model = RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=8,
            featureSubsetStrategy="0.6",
            seed=policy.SEED,
        ).fit(build_training_vectors(train_df, _FEATURES, "label"))
        df = model.transform(build_assembler(_FEATURES).transform(df))
        forecast = F.col("prediction") * base_spend
    return df.select(
        "member_no",
        "monetary_annual",
        "next_spend",
        "is_holdout",
        forecast.alias("expected_spend"),
    )


def compute_holdout_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing the forecast's holdout MAE with a last-year's-spend baseline."""
    actual = F.col("next_spend")
    return forecasts.filter(F.col("is_holdout") == 1).agg(
        F.count("*").alias("members"),
        F.avg(F.abs(F.col("expected_spend") - actual)).alias("forecast_error"),
        F.avg(F.abs(F.col("monetary_annual") - actual)).alias("repeat_error"),
        F.sum("expected_spend").alias("expected_spend"),
        F.sum(actual).alias("next_spend"),
    )
