"""Train, validate and explain churn models."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_indicator
from holdfast.models import calibration, explain, spend_forecast
from holdfast.models.churn import (
    BALANCED_FOREST,
    FULL_BOOSTING,
    LIGHT_BOOSTING,
    BalancedForest,
    Boosting,
    ChurnModel,
    TrainingSet,
    select_holdout,
    with_prediction,
)
from holdfast.models.registry import ModelRegistry
from holdfast.models.tuning import cross_validate_depths
from holdfast.operators import evaluation, monitoring, splits, thresholds
from holdfast.operators.features import FEATURES, FeatureEncoder
from holdfast.operators.validation import SCORING_COLUMNS, filter_complete_members
from holdfast.plans import inputs
from holdfast.runtime import materialize, resolve_output_dir
from holdfast.sources import files
from holdfast.sources.csv_tables import store_report, write_csv
from holdfast.sources.tables import read_table

logger = logging.getLogger(__name__)

MODEL_FOLDER = "model"
REGISTRY_FOLDER = "models"


def feature_matrix(
    spark: SparkSession, data_dir: str, members_csv: str | None = None
) -> DataFrame:
    """Build the churn model's thirteen features and label for members with complete data."""
    members = filter_complete_members(inputs.members(spark, data_dir, members_csv))
    return (
        FeatureEncoder.fit(members)
        .transform(members)
        .select("member_no", *FEATURES, "churned")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of labelled members to a deterministic holdout, stratified by churn."""
    return splits.with_holdout(
        inputs.members(spark, data_dir).select("member_no", "churned").dropna()
    )


def churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = FULL_BOOSTING,
    members_csv: str | None = None,
) -> DataFrame:
    """Train the boosted churn model, tune its threshold on the holdout and score every member.

    ``churn_predicted`` uses the default threshold and drives campaigns. ``tuned_predicted`` uses
    the tuned threshold and is only set for holdout rows. Writes ``model`` and ``model_report``.
    """
    folder = resolve_output_dir(spark, output_dir)
    training_set = TrainingSet.of(inputs.members(spark, data_dir, members_csv))
    model = training_set.fit(boosting)
    model.save(spark, files.join(folder, MODEL_FOLDER))

    scored = materialize(_predict_holdout(training_set, model))
    report = evaluation.build_quality_report(
        select_holdout(scored), with_untuned_accuracy=True
    )
    store_report(report, folder, "model_report", log=True)
    threshold = (
        thresholds.best_threshold(select_holdout(scored)).first().threshold_pct / 100
    )
    tuned = F.when(
        F.col("is_holdout") == 1, as_indicator(F.col("churn_probability") >= threshold)
    )
    return scored.withColumns(
        {"best_threshold": F.lit(threshold), "tuned_predicted": tuned}
    )


def forest_churn_model(
    spark: SparkSession, data_dir: str, forest: BalancedForest = BALANCED_FOREST
) -> DataFrame:
    """Train a class-balanced random forest as a challenger to boosting, using the same split."""
    training_set = TrainingSet.of(inputs.members(spark, data_dir))
    return _predict_holdout(training_set, training_set.fit(forest))


def _predict_holdout(training_set: TrainingSet, model: ChurnModel) -> DataFrame:
    return with_prediction(training_set.rows, model.classifier).select(
        "member_no", "churned", "is_holdout", "churn_probability", "churn_predicted"
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, members_csv: str | None = None
) -> DataFrame:
    """Score labelled or unlabelled members using only the model saved in ``model_dir``."""
    model = ChurnModel.load(spark, model_dir)
    scored = model.score_table(inputs.members(spark, data_dir, members_csv))
    return scored.select("member_no", "churn_probability", "churn_predicted")


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = LIGHT_BOOSTING,
) -> DataFrame:
    """Train and save a model, then return scores from both the in-memory and reloaded models."""
    model_dir = files.join(resolve_output_dir(spark, output_dir), MODEL_FOLDER)
    members = filter_complete_members(inputs.members(spark, data_dir), SCORING_COLUMNS)
    model = ChurnModel.fit(members, boosting)
    model.save(spark, model_dir)
    fitted_scores = with_prediction(
        model.encoder.transform(members), model.classifier
    ).select(
        "member_no", "churned", F.col("churn_probability").alias("fitted_probability")
    )
    return fitted_scores.join(
        score_with_saved_model(spark, data_dir, model_dir), "member_no"
    )


def tune_churn_model(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (3, 5, 7),
    folds: int = 3,
    boosting: Boosting = LIGHT_BOOSTING,
) -> DataFrame:
    """Tune the tree depth with stratified cross-validation and return all out-of-fold scores."""
    return cross_validate_depths(
        feature_matrix(spark, data_dir), boosting, depths, folds
    )


def next_year_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = inputs.YEAR_START,
    boosting: Boosting = LIGHT_BOOSTING,
) -> DataFrame:
    """Run out-of-time validation: train on the snapshot and score the following year's members.

    Writes the ``next_year_quality`` report.
    """
    model = ChurnModel.fit(
        filter_complete_members(inputs.members(spark, data_dir)), boosting
    )
    preds = model.score_table(
        materialize(inputs.build_members_as_of(spark, data_dir, as_of))
    )
    scored = materialize(
        preds.select(
            "member_no", "rfm_score", "churned", "churn_probability", "churn_predicted"
        )
    )
    folder = resolve_output_dir(spark, output_dir)
    store_report(
        evaluation.score_quality(scored), folder, "next_year_quality", log=True
    )
    return scored


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = inputs.YEAR_START,
    boosting: Boosting = LIGHT_BOOSTING,
) -> DataFrame:
    """Train a challenger on newer data and promote it only if it outperforms the active model.

    Both models are evaluated by ROC AUC on the same holdout of the members built for ``as_of``.
    The first run initializes the registry with a model trained on the snapshot. Model versions and
    promotion decisions are stored in ``models``, and the active version's scores are written to
    ``current_scores``.
    """
    folder = resolve_output_dir(spark, output_dir)
    registry = ModelRegistry(spark, files.join(folder, REGISTRY_FOLDER))
    if registry.version_in_use() is None:
        initial = ChurnModel.fit(
            filter_complete_members(inputs.members(spark, data_dir)), boosting
        )
        registry.use(registry.add(initial))
    training_set = TrainingSet.of(
        materialize(inputs.build_members_as_of(spark, data_dir, as_of))
    )
    challenger = training_set.fit(boosting)
    versions = {
        "incumbent": registry.version_in_use(),
        "challenger": registry.add(challenger),
    }
    models = {
        "incumbent": registry.load(versions["incumbent"]),
        "challenger": challenger,
    }

    scored = materialize(training_set.scored_by(models))
    aucs = evaluation.compute_roc_auc_by_column(select_holdout(scored), list(models))
    promoted = None not in aucs.values() and aucs["challenger"] > aucs["incumbent"]
    winner = "challenger" if promoted else "incumbent"
    registry.use(
        versions[winner], promoted=promoted, versions=versions, holdout_auc=aucs
    )
    logger.info("Holdout ROC AUC %s; version %d is in use", aucs, versions[winner])

    result = scored.select(
        "member_no",
        "churned",
        "rfm_score",
        "is_holdout",
        *[F.col(name).alias(f"{name}_probability") for name in models],
        F.lit(int(promoted)).alias("promoted"),
        F.col(winner).alias("churn_probability"),
    )
    current_scores = result.select("member_no", "churn_probability")
    path = files.join(folder, "current_scores")
    write_csv(current_scores.withColumn("model_version", F.lit(versions[winner])), path)
    return result


def calibrated_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the input probabilities against observed churn, out of fold to avoid leakage.

    Writes the ``calibrated_scores`` CSV directory and the ``calibration_effect`` report.
    """
    folder = resolve_output_dir(spark, output_dir)
    calibrated = materialize(
        calibration.calibrate_out_of_fold(inputs.scored(spark, data_dir))
    )
    write_csv(calibrated, files.join(folder, "calibrated_scores"))
    store_report(
        calibration.summarize_calibration(calibrated),
        folder,
        "calibration_effect",
        log=True,
    )
    return calibrated


def member_value_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = inputs.YEAR_START,
) -> DataFrame:
    """Forecast each member's spend for the year starting on ``as_of``, using only prior data.

    Writes the ``forecast_errors`` report, which compares against a naive prior-year spend baseline.
    """
    history = spend_forecast.build_spend_history(
        read_table(spark, data_dir, "member_accounts"),
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "renewal_bills"),
        as_of,
    )
    forecasts = spend_forecast.fit_and_forecast(history)
    errors = spend_forecast.compute_holdout_errors(forecasts)
    store_report(
        errors, resolve_output_dir(spark, output_dir), "forecast_errors", log=True
    )
    return forecasts


def feature_drift(
    spark: SparkSession, data_dir: str, as_of: date = inputs.YEAR_START
) -> DataFrame:
    """Measure feature drift between the training snapshot and the members built for ``as_of``.

    Unlike ``next_year_validation``, this needs no labels, so it can flag problems a year earlier.
    A population stability index (PSI) above 0.25 is a common threshold for retraining.
    """
    return monitoring.compute_feature_drift(
        filter_complete_members(inputs.members(spark, data_dir), SCORING_COLUMNS),
        filter_complete_members(
            inputs.build_members_as_of(spark, data_dir, as_of), SCORING_COLUMNS
        ),
    )


def churn_feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = LIGHT_BOOSTING
) -> DataFrame:
    """Rank features by permutation importance, measured as the drop in holdout ROC AUC."""
    training_set = TrainingSet.of(inputs.members(spark, data_dir))
    classifier = training_set.fit(boosting).classifier
    return explain.permutation_importance(select_holdout(training_set.rows), classifier)


def member_churn_reasons(
    spark: SparkSession,
    data_dir: str,
    per_member: int = 3,
    boosting: Boosting = LIGHT_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each at-risk member's top churn drivers relative to a typical renewer, for outreach.

    Uses the model saved in ``model_dir`` if provided; otherwise fits a new one.
    """
    members = filter_complete_members(inputs.members(spark, data_dir), SCORING_COLUMNS)
    model = (
        ChurnModel.load(spark, model_dir)
        if model_dir
        else ChurnModel.fit(members, boosting)
    )
    features = model.encoder.transform(members)
    baseline = explain.compute_renewer_baseline(features)
    return explain.churn_reasons(features, model.classifier, baseline, per_member)


def churn_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted churn odds ratios for card status, visit band and spend."""
    return explain.odds_ratios(inputs.members(spark, data_dir))
