"""Jobs that evaluate logged churn scores against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.numeric import is_finite
from holdfast.operators import (
    evaluation,
    monitoring,
    revenue,
    scaling,
    scores,
    thresholds,
)
from holdfast.plans import inputs
from holdfast.runtime import materialize, resolve_output_dir
from holdfast.sources.csv_tables import store_report
from holdfast.sources.tables import read_table


def model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``model_report``: best threshold, accuracy, ROC AUC, per-class metrics and revenue."""
    scored = materialize(
        inputs.scored(spark, data_dir).select(
            "churn_probability", "churned", "member_tier"
        )
    )
    report = evaluation.build_quality_report(scored).unionByName(
        revenue.build_recovery_report(scored)
    )
    return store_report(report, resolve_output_dir(spark, output_dir), "model_report")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy at each threshold from 0.30 to 0.69 and flag the best threshold."""
    return thresholds.sweep_thresholds(inputs.scored(spark, data_dir))


def auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and accuracy by scoring run and model version."""
    run_scores = scores.run_scores(read_table(spark, data_dir, "score_log"))
    labelled = scores.with_outcome(run_scores, inputs.members(spark, data_dir))
    return evaluation.score_quality(labelled, ["run_date", "model_version"]).drop(
        "flagged", "brier"
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's ROC AUC over all its scores, to within 0.002."""
    score_log = read_table(spark, data_dir, "score_log").filter(
        is_finite("churn_probability")
    )
    deduplicated = score_log.select(
        "score_id", "member_no", "model_version", "churn_probability"
    ).distinct()
    labelled = scores.with_outcome(deduplicated, inputs.members(spark, data_dir))
    return monitoring.sketched_auc(labelled, ["model_version"])


def class_metrics_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 of the at-risk flag for each tier."""
    scored = inputs.scored(spark, data_dir).dropna(subset=["member_tier"])
    return evaluation.compute_class_metrics(scored, ["member_tier"])


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one point per distinct probability."""
    return evaluation.compute_roc_pr_curves(inputs.scored(spark, data_dir))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift by churn risk decile, starting with the highest risk."""
    return evaluation.compute_decile_gains(inputs.scored(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted with observed churn, since revenue estimates assume calibrated scores."""
    return evaluation.compute_calibration(inputs.scored(spark, data_dir))


def scorecard_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged model scores with the rule-based scorecard on the same members."""
    rule_scored = scaling.with_rule_score(inputs.members(spark, data_dir))
    combined_scores = scores.with_current_score(
        rule_scored, read_table(spark, data_dir, "score_log")
    )
    return evaluation.compare_scorers(
        combined_scores, {"model": "churn_probability", "rule": "rule_score"}
    )


def renewal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the latest score available before each renewal against its outcome, by month."""
    score_log = read_table(spark, data_dir, "score_log")
    return monitoring.backtest_scores(inputs.renewals(spark, data_dir), score_log)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's score drift relative to the first run, as a retraining signal."""
    return monitoring.compute_score_drift(read_table(spark, data_dir, "score_log"))
