"""Evaluate candidate decision thresholds in a single pass over the scores."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.numeric import as_indicator, total

_DEFAULT_THRESHOLD_PCT = round(policy.AT_RISK_THRESHOLD * 100)


def _floor_to_percent(probability: Column) -> Column:
    """Return the largest integer ``i`` for which ``probability >= i / 100`` in double precision."""
    rounded = F.rint(probability * 100)
    return rounded.cast("int") - as_indicator(probability < rounded / 100)


def count_by_threshold(
    scored: DataFrame,
    groups: Mapping[str, Column],
    percents: range = policy.THRESHOLD_PERCENTS,
) -> DataFrame:
    """Count the members of each named group above and below each ``threshold_pct``.

    ``<name>`` counts probabilities at or above the threshold and ``<name>_below`` those below it.
    Members are pre-aggregated into one-percent buckets, so only the buckets are expanded per
    threshold. Every threshold gets a row, even if the input is empty.
    """
    bucket = _floor_to_percent(F.col("churn_probability")).alias("reached")
    histogram = scored.groupBy(bucket).agg(
        *[F.count_if(condition).alias(name) for name, condition in groups.items()]
    )
    # An all-null row adds nothing to the counts but keeps the thresholds when the input is empty.
    placeholder = scored.sparkSession.range(1, numPartitions=1).drop("id")
    meets_threshold = F.col("reached") >= F.col("threshold_pct")
    thresholds = F.sequence(
        F.lit(percents[0]), F.lit(percents[-1]), F.lit(percents.step)
    )
    return (
        histogram.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("threshold_pct", F.explode(thresholds))
        .groupBy("threshold_pct")
        .agg(
            *[total(name, where=meets_threshold).alias(name) for name in groups],
            *[
                total(name, where=~meets_threshold).alias(f"{name}_below")
                for name in groups
            ],
        )
    )


def sweep_thresholds(
    scored: DataFrame, percents: range = policy.THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute the confusion matrix and accuracy per threshold for scored, labelled members.

    ``is_best`` marks the most accurate threshold, choosing the lowest on ties. It falls back to
    the default threshold if none makes a correct prediction.
    """
    classes = {"lost": F.col("churned") == 1, "kept": F.col("churned") == 0}
    counts = count_by_threshold(scored, classes, percents).select(
        "threshold_pct",
        F.col("lost").alias("true_pos"),
        F.col("kept").alias("false_pos"),
        F.col("kept_below").alias("true_neg"),
        F.col("lost_below").alias("false_neg"),
    )
    correct = F.col("true_pos") + F.col("true_neg")
    is_fallback = (correct == 0) & (F.col("threshold_pct") == _DEFAULT_THRESHOLD_PCT)
    rank_window = Window.orderBy(correct.desc(), is_fallback.desc(), "threshold_pct")
    return counts.withColumns(
        {
            "accuracy": F.try_divide(
                correct, correct + F.col("false_pos") + F.col("false_neg")
            ),
            "is_best": as_indicator(F.row_number().over(rank_window) == 1),
        }
    )


def best_threshold(scored: DataFrame) -> DataFrame:
    """Return the single row that ``sweep_thresholds`` marks as best."""
    return sweep_thresholds(scored).filter(F.col("is_best") == 1).drop("is_best")
