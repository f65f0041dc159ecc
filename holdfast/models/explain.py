"""Churn explainability: global feature importance, per-member reasons and odds ratios."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.errors import UnusableDataError
from holdfast.functions.members import is_at_risk
from holdfast.models.churn import with_prediction
from holdfast.models.training import build_training_vectors
from holdfast.operators.evaluation import score_quality
from holdfast.operators.features import FEATURES, with_derived_features
from holdfast.operators.order_statistics import at_or_below, find_values_at_ranks
from holdfast.operators.ranking import with_rank
from holdfast.operators.scaling import with_churn_signals
from holdfast.operators.small_tables import create_local_df, with_row_number
from holdfast.operators.splits import lot
from holdfast.operators.validation import filter_complete_members
from holdfast.runtime import materialize
from holdfast.schemas import BIGINT, DOUBLE, STRING, build_schema

_UNCHANGED = "none"
_ODDS_TERMS = ("card", "low", "high", "spend_z")
_ODDS_RATIOS = build_schema(term=STRING, odds_ratio=DOUBLE, members=BIGINT)

# Features that outreach can act on, each mapped to the encoded features derived from it.
_REASONS = {
    "has_credit_card": (),
    "recency_days": ("r",),
    "frequency_annual": ("f", "visit_freq_enc"),
    "monetary_annual": ("m", "is_high_value"),
    "avg_transaction_value": (),
}


def permutation_importance(
    holdout_df: DataFrame, classifier: PipelineModel
) -> DataFrame:
    """Compute the drop in holdout ROC AUC when each feature's values are permuted across rows.

    Rows are ordered randomly and values are cyclically shifted by one row, so a single ranking and
    join permute every feature across the whole holdout, and one pass scores all variants.
    """
    # Use a new seed: the random keys that selected the holdout have a different cutoff per class.
    random_key = lot(policy.SEED + 1).alias("lot")
    ranked_df = with_rank(holdout_df.select(random_key, "churned", *FEATURES), ["lot"])
    shifted_df = ranked_df.select(
        (F.col("rank") % F.col("n") + 1).alias("rank"),
        F.struct(*FEATURES).alias("donor"),
    )
    permuted_cols = {
        name: F.when(F.col("feature") == name, F.col("donor")[name]).otherwise(
            F.col(name)
        )
        for name in FEATURES
    }
    variants_df = (
        ranked_df.join(shifted_df, "rank")
        .withColumn("feature", F.explode(F.lit([_UNCHANGED, *FEATURES])))
        .withColumns(permuted_cols)
    )
    base_auc = F.max(F.when(F.col("feature") == _UNCHANGED, F.col("roc_auc")))
    importance_df = (
        score_quality(with_prediction(variants_df, classifier), ["feature"])
        .select(
            "feature",
            base_auc.over(Window.partitionBy()).alias("base_auc"),
            F.col("roc_auc").alias("shuffled_auc"),
        )
        .filter(F.col("feature") != _UNCHANGED)
        .withColumn("importance", F.col("base_auc") - F.col("shuffled_auc"))
    )
    return with_row_number(importance_df, F.desc("importance"), "feature").select(
        *importance_df.columns, F.col("row_no").alias("importance_rank")
    )


def compute_renewer_baseline(features_df: DataFrame) -> dict[str, float]:
    """Return each reason feature's median among renewers, and the mode of its encodings at that value."""
    renewed_df = features_df.filter(F.col("churned") == 0)
    unpivoted_df = renewed_df.unpivot([], list(_REASONS), "feature", "amount")
    medians_df = find_values_at_ranks(
        unpivoted_df, F.col("amount"), [at_or_below(Fraction(1, 2))], ["feature"]
    )
    medians = {row.feature: row.value for row in medians_df.collect()}
    if not medians:
        raise UnusableDataError("No member renewed, so there is nobody to compare with")
    mode_exprs = [
        F.mode(F.when(F.col(reason) == medians[reason], F.col(name)), True).alias(name)
        for reason, encoded_features in _REASONS.items()
        for name in encoded_features
    ]
    return medians | renewed_df.agg(*mode_exprs).first().asDict()


def churn_reasons(
    features_df: DataFrame,
    classifier: PipelineModel,
    baseline: Mapping[str, float],
    max_reasons: int,
) -> DataFrame:
    """Return the features that contribute most to each at-risk member's churn probability.

    A feature's contribution is the drop in probability when it is set to its ``baseline`` value and
    its derived features are updated to match. Only positive contributions are listed; a member with
    none gets a single row with a null feature.
    """
    scored_df = materialize(
        with_prediction(features_df.select("member_no", *FEATURES), classifier)
    )
    feature = F.col("feature")
    counterfactual_cols = {
        "member_value": F.coalesce(
            *[F.when(feature == name, F.col(name)) for name in _REASONS]
        ),
        "typical_value": F.coalesce(
            *[F.when(feature == name, baseline[name]) for name in _REASONS]
        ),
    }
    for reason, encoded_features in _REASONS.items():
        for name in (reason, *encoded_features):
            counterfactual_cols[name] = F.when(
                feature == reason, baseline[name]
            ).otherwise(F.col(name))
    counterfactuals_df = (
        scored_df.filter(is_at_risk())
        .select("member_no", *FEATURES, F.col("churn_probability").alias("actual"))
        .withColumn("feature", F.explode(F.lit(list(_REASONS))))
        .withColumns(counterfactual_cols)
    )
    increases_risk = F.col("added_probability") > 0
    rank_window = Window.partitionBy("member_no").orderBy(
        F.desc("added_probability"), "feature"
    )
    detail_cols = ("feature", "member_value", "typical_value", "added_probability")
    return (
        with_prediction(with_derived_features(counterfactuals_df), classifier)
        .withColumn("added_probability", F.col("actual") - F.col("churn_probability"))
        .withColumn("reason_rank", F.row_number().over(rank_window))
        .filter(
            (F.col("reason_rank") <= max_reasons)
            & (increases_risk | (F.col("reason_rank") == 1))
        )
        .select(
            "member_no",
            F.col("actual").alias("churn_probability"),
            "reason_rank",
            *[F.when(increases_risk, F.col(name)).alias(name) for name in detail_cols],
        )
    )


def odds_ratios(members: DataFrame) -> DataFrame:
    """Estimate scorecard odds ratios by plain logistic regression; null unless both classes occur."""
    required_cols = ("churned", "has_credit_card", "visit_frequency", "monetary_annual")
    signals_df = with_churn_signals(filter_complete_members(members, required_cols))
    member_count, churner_count = signals_df.agg(
        F.count("*"), F.count_if(F.col("churned") == 1)
    ).first()
    ratios = [None] * (len(_ODDS_TERMS) + 1)
    if 0 < churner_count < member_count:
        estimator = GeneralizedLinearRegression(labelCol="churned", family="binomial")
        model = estimator.fit(
            build_training_vectors(signals_df, _ODDS_TERMS, "churned")
        )
        ratios = [
            _safe_exp(weight) for weight in (model.intercept, *model.coefficients)
        ]
    terms = zip(("intercept", *_ODDS_TERMS), ratios, strict=True)
    return create_local_df(
        members.sparkSession, [(*term, member_count) for term in terms], _ODDS_RATIOS
    )


def _safe_exp(weight: float) -> float:
    """Return ``exp(weight)``, or infinity on overflow, since perfect separation makes weights unbounded."""
    try:
        return math.exp(weight)
    except OverflowError:
        return math.inf
