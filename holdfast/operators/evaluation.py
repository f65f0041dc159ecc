"""Evaluate churn probabilities against observed outcomes.

Inputs have ``churn_probability`` and ``churned`` columns; rows where either is null are excluded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.members import is_at_risk
from holdfast.functions.numeric import as_indicator, ratio_or_zero, total, int_div
from holdfast.operators import ranking
from holdfast.operators.small_tables import join_group_stats
from holdfast.operators.thresholds import best_threshold
from holdfast.runtime import materialize

SCORE_BINS = 10


def filter_labelled_scores(scored: DataFrame) -> DataFrame:
    """Return the rows that have both a probability and a label."""
    return scored.filter(
        F.col("churn_probability").isNotNull() & F.col("churned").isNotNull()
    )


def is_correct(probability_col: str = "churn_probability") -> Column:
    """Return whether the at-risk flag matches the label."""
    return as_indicator(is_at_risk(probability_col)) == F.col("churned")


def score_bin() -> Column:
    """Return the zero-based, equal-width probability bin; 1.0 falls in the last bin."""
    return F.least(
        F.floor(F.col("churn_probability") * SCORE_BINS), F.lit(SCORE_BINS - 1)
    )


def _count_outcomes_by_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        filter_labelled_scores(scored)
        .groupBy(*by, "churn_probability")
        .agg(F.sum("churned").alias("lost"), F.sum(1 - F.col("churned")).alias("kept"))
    )


def score_quality(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute member, churner and flagged counts, ROC AUC, accuracy and Brier score per group.

    The AUC is exact: the share of concordant churner/non-churner pairs, with ties counting half.
    Pairs are counted without being materialized, first within each range partition of the scores
    and then across partitions.
    """
    order_by = ["churn_probability"]
    score = F.col("churn_probability")
    positives = F.col("lost")
    negatives = F.col("kept")
    partition_stats = (
        ranking.range_partition(_count_outcomes_by_score(scored, by), order_by, by)
        .withColumn(
            "kept_below",
            ranking.running_sum_within_partition("kept", order_by, by) - negatives / 2,
        )
        .groupBy(*by, ranking.RANGE_PARTITION_COLUMN)
        .agg(
            F.sum(positives).alias("lost"),
            F.sum(negatives).alias("kept"),
            F.sum(positives * F.col("kept_below")).alias("pairs_within"),
            total(positives + negatives, where=is_at_risk()).alias("flagged"),
            F.sum(F.when(is_at_risk(), positives).otherwise(negatives)).alias(
                "correct"
            ),
            F.sum(
                positives * (1 - score) * (1 - score) + negatives * score * score
            ).alias("squared_error"),
        )
        .withColumn(
            "kept_below", ranking.sum_of_preceding_partitions("kept", by).cast("double")
        )
    )
    member_count = total(positives + negatives)
    concordant_pairs = F.sum(F.col("pairs_within") + positives * F.col("kept_below"))
    return partition_stats.groupBy(*by).agg(
        member_count.alias("members"),
        total(positives).alias("churners"),
        total("flagged").alias("flagged"),
        F.try_divide(
            concordant_pairs, F.sum(positives) * F.sum(negatives).cast("double")
        ).alias("roc_auc"),
        F.try_divide(F.sum("correct"), member_count).alias("accuracy"),
        F.try_divide(F.sum("squared_error"), member_count).alias("brier"),
    )


def compute_roc_auc_by_column(
    scored: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return each column's exact ROC AUC on the rows where all are non-null; None if undefined."""
    complete_df = scored.select("churned", *columns).dropna()
    unpivoted_df = complete_df.unpivot(
        "churned", list(columns), "scorer", "churn_probability"
    )
    auc_rows = (
        score_quality(unpivoted_df, ["scorer"]).select("scorer", "roc_auc").collect()
    )
    return dict.fromkeys(columns) | dict(auc_rows)


def compare_scorers(scored: DataFrame, scorers: Mapping[str, str]) -> DataFrame:
    """Compare probability columns, keyed by scorer name, on the members scored by all of them.

    ``only_correct`` counts the members that only this scorer classifies correctly.
    """
    score_cols = [F.col(column).alias(name) for name, column in scorers.items()]
    complete_df = materialize(scored.select("churned", *score_cols).dropna())
    num_correct = sum(as_indicator(is_correct(name)) for name in scorers)
    only_correct_df = complete_df.agg(
        *[
            F.count_if(is_correct(name) & (num_correct == 1)).alias(name)
            for name in scorers
        ]
    ).unpivot([], list(scorers), "scorer", "only_correct")
    unpivoted_df = complete_df.unpivot(
        "churned", list(scorers), "scorer", "churn_probability"
    )
    return (
        only_correct_df.join(score_quality(unpivoted_df, ["scorer"]), "scorer", "left")
        .fillna(0, ["members", "flagged"])
        .select(
            "scorer",
            "members",
            "flagged",
            "accuracy",
            "roc_auc",
            "brier",
            "only_correct",
        )
    )


def compute_roc_pr_curves(scored: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct probability as a threshold."""
    running_totals = ranking.with_running_totals(
        _count_outcomes_by_score(scored),
        ["lost", "kept"],
        [F.desc("churn_probability")],
    )
    true_pos = F.col("running_lost")
    false_pos = F.col("running_kept")
    return running_totals.select(
        F.col("churn_probability").alias("threshold"),
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        (true_pos / (true_pos + false_pos)).alias("precision"),
        F.try_divide(true_pos, "total_lost").alias("recall"),
        F.try_divide(false_pos, "total_kept").alias("false_pos_rate"),
    )


def compute_decile_gains(scored: DataFrame) -> DataFrame:
    """Compute churn rate, lift and cumulative gain per decile, where decile 1 is the riskiest."""
    members = filter_labelled_scores(scored).select(
        "member_no", "churn_probability", "churned"
    )
    ranked = ranking.with_rank(members, [F.desc("churn_probability"), "member_no"])
    decile = (int_div((F.col("rank") - 1) * 10, F.col("n")) + 1).cast("int")
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("members"),
        F.sum("churned").alias("churners"),
        F.min("churn_probability").alias("min_probability"),
        F.avg("churned").alias("churn_rate"),
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_churners = F.sum("churners").over(full_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                "churn_rate", total_churners / F.sum("members").over(full_window)
            ),
            "captured_share": F.try_divide(
                F.sum("churners").over(cumulative_window), total_churners
            ),
        }
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed churn in each equal-width probability bin."""
    error = F.col("churn_probability") - F.col("churned")
    return (
        filter_labelled_scores(scored)
        .groupBy(score_bin().cast("int").alias("score_bin"))
        .agg(
            F.count("*").alias("members"),
            F.avg("churn_probability").alias("mean_probability"),
            F.avg("churned").alias("churn_rate"),
            F.avg(error * error).alias("brier"),
        )
    )


def compute_confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the true and false positives and negatives of the at-risk flag per group."""
    is_churned = F.col("churned") == 1
    return (
        filter_labelled_scores(scored)
        .groupBy(*by)
        .agg(
            F.count_if(is_at_risk() & is_churned).alias("true_pos"),
            F.count_if(is_at_risk() & ~is_churned).alias("false_pos"),
            F.count_if(~is_at_risk() & ~is_churned).alias("true_neg"),
            F.count_if(~is_at_risk() & is_churned).alias("false_neg"),
        )
    )


def _class_metric_columns(label: int) -> dict[str, Column]:
    """Return one class's metrics from the confusion matrix counts. Undefined ratios are 0."""
    suffix, other_suffix = ("pos", "neg") if label else ("neg", "pos")
    correct = F.col(f"true_{suffix}")
    support = correct + F.col(f"false_{other_suffix}")
    predicted = correct + F.col(f"false_{suffix}")
    return {
        "support": support,
        "predicted": predicted,
        "precision": ratio_or_zero(correct, predicted),
        "recall": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, support + predicted),
    }


def compute_class_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for both classes in each group, plus group accuracy."""
    class_structs = [
        F.struct(
            F.lit(label).alias("label"),
            *[
                metric.alias(name)
                for name, metric in _class_metric_columns(label).items()
            ],
        )
        for label in (0, 1)
    ]
    correct = F.col("true_pos") + F.col("true_neg")
    accuracy = correct / (correct + F.col("false_pos") + F.col("false_neg"))
    return compute_confusion_matrix(scored, by).select(
        *by, F.inline(F.array(class_structs)), accuracy.alias("accuracy")
    )


def unpivot_metrics(
    metrics_df: DataFrame, sections: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Unpivot a single row of metrics into ``section``, ``metric`` and ``value`` columns."""
    metric_structs = [
        F.struct(F.lit(section), F.lit(metric), value.cast("double"))
        for section, metrics in sections.items()
        for metric, value in metrics.items()
    ]
    return metrics_df.select(
        F.inline(F.array(metric_structs)).alias("section", "metric", "value")
    )


def build_quality_report(
    scored: DataFrame, with_untuned_accuracy: bool = False
) -> DataFrame:
    """Report the best threshold, accuracy and per-class metrics at that threshold, and ROC AUC.

    The threshold is tuned and evaluated on the same rows, so its accuracy is optimistically
    biased; ``with_untuned_accuracy`` adds the accuracy of the default at-risk flag. Scans the
    input twice.
    """
    quality_df = score_quality(scored).select(
        "roc_auc", F.col("accuracy").alias("untuned_accuracy")
    )
    model_metrics = {
        "threshold": F.col("threshold_pct") / 100,
        "accuracy": F.col("accuracy"),
        "roc_auc": F.col("roc_auc"),
    }
    if with_untuned_accuracy:
        model_metrics["untuned_accuracy"] = F.col("untuned_accuracy")

    neg_metrics = _class_metric_columns(0)
    pos_metrics = _class_metric_columns(1)
    ratio_names = ("precision", "recall", "f1")

    def average_metrics(neg_weight: Column, pos_weight: Column) -> dict[str, Column]:
        averages = {
            name: ratio_or_zero(
                neg_metrics[name] * neg_weight + pos_metrics[name] * pos_weight,
                neg_weight + pos_weight,
            )
            for name in ratio_names
        }
        return {**averages, "support": neg_metrics["support"] + pos_metrics["support"]}

    sections = {
        "model": model_metrics,
        "class_0": {name: neg_metrics[name] for name in (*ratio_names, "support")},
        "class_1": {name: pos_metrics[name] for name in (*ratio_names, "support")},
        "macro_avg": average_metrics(F.lit(1), F.lit(1)),
        "weighted_avg": average_metrics(neg_metrics["support"], pos_metrics["support"]),
    }
    return unpivot_metrics(
        join_group_stats(best_threshold(scored), quality_df), sections
    )
