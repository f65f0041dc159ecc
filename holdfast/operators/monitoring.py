"""Model monitoring: score drift, feature drift, backtests and long-term model quality."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.functions.members import is_at_risk
from holdfast.functions.numeric import (
    double_array_literal,
    as_indicator,
    is_finite,
    total,
)
from holdfast.operators.evaluation import (
    SCORE_BINS,
    is_correct,
    filter_labelled_scores,
    score_bin,
)
from holdfast.operators.features import spend_per_visit
from holdfast.operators.order_statistics import (
    SKETCH_ACCURACY,
    at_or_below,
    find_values_at_ranks,
)
from holdfast.operators.ranking import with_running_totals
from holdfast.operators.scores import run_scores
from holdfast.operators.small_tables import join_group_stats
from holdfast.operators.time_joins import asof_join
from holdfast.runtime import materialize
from holdfast.schemas import RFM_COLUMNS

# The model's other features are derived from these columns.
_NUMERIC_COLUMNS = (*RFM_COLUMNS, "avg_transaction_value", "spend_per_visit")
_CATEGORICAL_COLUMNS = ("has_credit_card", "visit_frequency", "member_tier")


def _psi_term(share: Column, base_share: Column) -> Column:
    """Return one bin's contribution to the population stability index (PSI)."""
    return (share - base_share) * F.log(share / base_share)


def compute_score_drift(score_log: DataFrame) -> DataFrame:
    """Measure the drift of each run's churn probabilities from the baseline (first) run.

    ``stability_index`` is the population stability index over ten smoothed bins, and ``max_gap``
    is the exact Kolmogorov-Smirnov distance. A run's empirical CDF is constant between its own
    values, so the maximum gap occurs at or just before one of them. The baseline CDF is evaluated
    at those points with a single running total over all runs.
    """
    score_counts = (
        run_scores(score_log)
        .filter(F.col("churn_probability").isNotNull())
        .groupBy("run_date", "churn_probability")
        .agg(F.count("*").alias("own"))
    )
    cumulative_counts = with_running_totals(
        score_counts, ["own"], ["churn_probability"], by=["run_date"]
    )
    is_baseline = F.col("run_date") == F.lit(
        cumulative_counts.agg(F.min("run_date")).first()[0]
    )
    cdf_points = with_running_totals(
        cumulative_counts.withColumn(
            "base", F.when(is_baseline, F.col("own")).otherwise(0)
        ),
        ["base"],
        ["churn_probability", "run_date"],
    )
    # Every run needs the baseline count at a probability to evaluate the CDF just before it.
    cdf_points = cdf_points.withColumn(
        "base", F.max("base").over(Window.partitionBy("churn_probability"))
    )

    def cdf_gap(run_count: Column, base_count: Column) -> Column:
        return F.abs(run_count / F.col("total_own") - base_count / F.col("total_base"))

    run_count = F.col("running_own")
    base_count = F.col("running_base")
    member_count = F.sum("own")
    bin_shares = [
        (total("own", where=score_bin() == bin_index) + 0.5)
        / (member_count + SCORE_BINS * 0.5)
        for bin_index in range(SCORE_BINS)
    ]
    max_gap = F.greatest(
        cdf_gap(run_count, base_count),
        cdf_gap(run_count - F.col("own"), base_count - F.col("base")),
    )
    run_stats = materialize(
        cdf_points.groupBy("run_date").agg(
            member_count.alias("members"),
            (total("own", where=is_at_risk()) / member_count).alias("at_risk_share"),
            F.array(bin_shares).alias("shares"),
            F.max(max_gap).alias("max_gap"),
        )
    )
    psi_terms = F.zip_with("shares", "base_shares", _psi_term)
    return join_group_stats(
        run_stats,
        run_stats.filter(is_baseline).select(F.col("shares").alias("base_shares")),
    ).select(
        "run_date",
        "members",
        "at_risk_share",
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
            "stability_index"
        ),
        "max_gap",
    )


def compute_feature_drift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute the PSI of each model input between two tables of scorable members.

    Numeric columns are binned at the baseline's quintile edges, categorical columns by value. Each
    observed bin is smoothed by adding 0.5 to both counts, so that unseen values give a finite PSI.
    """
    baseline_df = baseline_df.withColumn("spend_per_visit", spend_per_visit())
    current_df = current_df.withColumn("spend_per_visit", spend_per_visit())
    numeric_values = baseline_df.unpivot([], list(_NUMERIC_COLUMNS), "name", "amount")
    quintiles = [at_or_below(Fraction(k, 5)) for k in range(1, 5)]
    bin_exprs = dict.fromkeys(_NUMERIC_COLUMNS, F.lit(0)) | {
        name: F.col(name) for name in _CATEGORICAL_COLUMNS
    }
    for edge in find_values_at_ranks(
        numeric_values, F.col("amount"), quintiles, ["name"]
    ).collect():
        bin_exprs[edge.name] += as_indicator(F.col(edge.name) > edge.value)
    combined_df = baseline_df.withColumn("is_after", F.lit(False)).unionByName(
        current_df.withColumn("is_after", F.lit(True))
    )
    bin_counts = (
        combined_df.withColumns(
            {name: bin_expr.cast("string") for name, bin_expr in bin_exprs.items()}
        )
        .unpivot("is_after", list(bin_exprs), "column_name", "bin")
        .groupBy("column_name", "bin")
        .agg(
            F.count_if(~F.col("is_after")).alias("before"),
            F.count_if("is_after").alias("after"),
        )
    )
    feature_window = Window.partitionBy("column_name")
    baseline_share, current_share = (
        (F.col(period) + 0.5) / F.sum(F.col(period) + 0.5).over(feature_window)
        for period in ("before", "after")
    )
    return (
        bin_counts.withColumn("term", _psi_term(current_share, baseline_share))
        .groupBy("column_name")
        .agg(
            F.sum("before").alias("members_before"),
            F.sum("after").alias("members_after"),
            F.sum("term").alias("stability_index"),
        )
    )


def backtest_scores(renewals: DataFrame, score_log: DataFrame) -> DataFrame:
    """Evaluate the latest finite score before each renewal against its outcome, per due month."""
    valid_scores = run_scores(score_log.filter(is_finite("churn_probability")))
    scored = asof_join(
        renewals, "due_date", valid_scores, "run_date", "churn_probability"
    )
    is_scored_churner = F.col("churn_probability").isNotNull() & (F.col("churned") == 1)
    return scored.groupBy(month_start("due_date").alias("due_month")).agg(
        F.count("*").alias("renewals"),
        F.count("churn_probability").alias("scored"),
        F.count_if(is_scored_churner).alias("lost"),
        F.count_if(is_at_risk()).alias("flagged"),
        F.count_if(is_at_risk() & is_scored_churner).alias("caught"),
        F.avg(as_indicator(is_correct())).alias("accuracy"),
    )


def sketched_auc(scored: DataFrame, by: Sequence[str], points: int = 1000) -> DataFrame:
    """Estimate ROC AUC per group in one aggregation, without sorting the scores.

    Each class is summarized by evenly spaced quantiles. For any distribution, including ties,
    the error is at most ``1 / points`` plus twice the error of the quantile sketch.
    """
    quantile_levels = double_array_literal([(i + 0.5) / points for i in range(points)])
    class_quantiles = (
        filter_labelled_scores(scored)
        .groupBy(*by, "churned")
        .agg(
            F.count("*").alias("scores"),
            F.percentile_approx(
                "churn_probability", quantile_levels, SKETCH_ACCURACY
            ).alias("quantiles"),
        )
    )
    is_churned = F.col("churned") == 1
    cumulative_window = Window.partitionBy(*by).orderBy("quantile")
    ties_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    retained_below = (
        F.count_if(~is_churned).over(cumulative_window)
        - F.count_if(~is_churned).over(ties_window) / 2
    )
    churned_count, retained_count = (
        F.max(F.when(in_class, F.col("scores")).otherwise(0))
        for in_class in (is_churned, ~is_churned)
    )
    auc = F.avg(F.when(is_churned, F.col("kept_below"))) / points
    return (
        class_quantiles.select(
            *by, "churned", "scores", F.explode("quantiles").alias("quantile")
        )
        .withColumn("kept_below", retained_below)
        .groupBy(*by)
        .agg(
            (churned_count + retained_count).alias("scores"),
            churned_count.alias("churner_scores"),
            F.when(retained_count > 0, auc).alias("roc_auc"),
        )
    )
