"""Estimate each campaign's per-member uplift from treated and control renewals.

A single logistic regression models churn from the member's covariates, the campaign that targeted
them and, if the offer was sent, a per-campaign treatment effect that interacts with the
covariates. A ridge penalty shrinks poorly supported interactions towards a constant effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast import policy
from holdfast.errors import UnusableDataError
from holdfast.functions.numeric import as_indicator
from holdfast.models.training import build_assembler, build_training_vectors
from holdfast.operators.campaign_effects import compute_win_back
from holdfast.operators.ranking import build_label_encoding
from holdfast.operators.small_tables import (
    join_group_stats,
    broadcast_if_small,
    create_local_df,
)
from holdfast.schemas import DOUBLE, INT, build_schema

_RIDGE_PENALTY = 0.01
# Members are grouped into profiles by these columns to measure the sample size behind an estimate.
_PROFILE_COLUMNS = ("has_credit_card", "visit_frequency", "member_tier")


def _baseline_covariates() -> dict[str, Column]:
    """Return the pre-treatment covariates, centered on zero and comparably scaled."""
    return {
        "card": F.col("has_credit_card") - 0.5,
        "high_value": as_indicator(F.col("member_tier").isin(*policy.HIGH_VALUE_TIERS))
        - 0.5,
        **{score: (F.col(score) - 3) / 4 for score in ("r", "f", "m")},
    }


def _campaign_terms(is_treated: Column) -> dict[str, Column]:
    """Return the regression terms that have separate coefficients for each campaign."""
    interactions = {
        f"sent_{name}": is_treated * col for name, col in _baseline_covariates().items()
    }
    return {"picked": F.lit(1), "sent": is_treated, **interactions}


def _build_design_matrix(encoded_df: DataFrame) -> DataFrame:
    """Build sparse vectors of the covariates, then the campaign terms crossed with ``code``."""
    covariates = {f"trait_{name}": col for name, col in _baseline_covariates().items()}
    terms = _campaign_terms(F.col("is_treated"))
    df = (
        build_assembler(list(terms))
        .setOutputCol("terms")
        .transform(encoded_df.withColumns(covariates | terms))
    )
    encoder = OneHotEncoder(inputCol="code", outputCol="chosen", dropLast=False).fit(df)
    interaction = Interaction(inputCols=["chosen", "terms"], outputCol="placed")
    crossed_df = interaction.transform(encoder.transform(df))
    return build_training_vectors(crossed_df, [*covariates, "placed"], "churned")


def _min_arm_sizes(targeted: DataFrame, *by: str) -> DataFrame:
    """Return the smaller of each group's treated and control arm sizes as ``evidence``."""
    n_treated = F.sum("is_treated")
    return targeted.groupBy(*by).agg(
        F.least(n_treated, F.count("*") - n_treated).alias("evidence")
    )


@dataclass(frozen=True)
class UpliftModel:
    """Predicts churn with and without an offer, for campaigns with treated and control arms.

    ``campaigns`` stores each ``campaign`` and its ``weights`` in a DataFrame, so query plans do
    not grow with the number of campaigns.
    """

    intercept: float
    trait_weights: Sequence[float]
    campaigns: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, targeted: DataFrame) -> "UpliftModel":
        """Fit the model on targeted renewals enriched with member attributes and RFM scores."""
        tested_campaigns = _min_arm_sizes(targeted, "campaign").filter(
            F.col("evidence") > 0
        )
        codes = build_label_encoding(tested_campaigns, "campaign", "code")
        if codes.isEmpty():
            raise UnusableDataError("No campaign has both treated and control renewals")
        design_matrix = _build_design_matrix(
            targeted.join(broadcast_if_small(codes), "campaign")
        )
        model = LogisticRegression(labelCol="churned", regParam=_RIDGE_PENALTY).fit(
            design_matrix
        )
        weights = model.coefficients.toArray().tolist()
        n_covariates = len(_baseline_covariates())
        weights_by_code = enumerate(
            batched(weights[n_covariates:], len(_campaign_terms(F.lit(1))))
        )
        schema = build_schema(code=INT, weights=ArrayType(DOUBLE))
        weights_df = create_local_df(codes.sparkSession, weights_by_code, schema)
        campaigns = codes.join(weights_df, "code").drop("code")
        evidence = _min_arm_sizes(targeted, "campaign", *_PROFILE_COLUMNS)
        return cls(model.intercept, weights[:n_covariates], campaigns, evidence)

    def _effect(self, weights: Column) -> dict[str, Column]:
        """Return control and treated churn probabilities and ``uplift`` for campaign weights."""
        covariate_weights = zip(
            _baseline_covariates().values(), self.trait_weights, strict=True
        )
        base_logit = self.intercept + sum(
            col * weight for col, weight in covariate_weights
        )

        def predict_churn(is_treated: int) -> Column:
            terms = enumerate(_campaign_terms(F.lit(is_treated)).values())
            return 1 / (
                1 + F.exp(-base_logit - sum(term * weights[i] for i, term in terms))
            )

        control = predict_churn(0)
        treated = predict_churn(1)
        return {
            "churn_if_left": control,
            "churn_if_contacted": treated,
            "uplift": control - treated,
        }

    def with_uplift(self, df: DataFrame) -> DataFrame:
        """Add both churn probabilities and ``uplift``; drop rows with an unknown ``campaign``."""
        joined_df = df.join(broadcast_if_small(self.campaigns), "campaign")
        return joined_df.withColumns(self._effect(F.col("weights"))).drop("weights")

    def recommend(
        self, members: DataFrame, fee: float = policy.ANNUAL_FEE
    ) -> DataFrame:
        """Return the uplift and expected revenue for each member and campaign.

        ``is_recommended`` flags the member's best campaign among those with positive uplift and
        with both treated and control renewals for the member's profile. Without both arms, the
        uplift is an extrapolation.
        """
        all_campaigns = self.campaigns.agg(
            F.collect_list(F.struct("campaign", "weights")).alias("every")
        )
        profile_evidence = self.evidence.groupBy(*_PROFILE_COLUMNS).agg(
            F.map_from_entries(F.collect_list(F.struct("campaign", "evidence"))).alias(
                "tested"
            )
        )

        def score_campaign(entry: Column) -> Column:
            effect_cols = [
                col.alias(name) for name, col in self._effect(entry.weights).items()
            ]
            evidence = F.coalesce(F.try_element_at("tested", entry.campaign), F.lit(0))
            return F.struct(
                entry.campaign.alias("campaign"),
                *effect_cols,
                evidence.alias("evidence"),
            )

        # Compare campaigns in an array column within each row to avoid shuffling the members.
        eligible_options = F.filter(
            "options", lambda x: (x.evidence > 0) & (x.uplift > 0)
        )
        sort_keys = F.transform(
            eligible_options, lambda x: F.struct(-x.uplift, x.campaign.alias("name"))
        )
        return (
            join_group_stats(
                join_group_stats(members, all_campaigns),
                profile_evidence,
                _PROFILE_COLUMNS,
            )
            .withColumn("options", F.transform("every", score_campaign))
            .select(
                "member_no", F.array_min(sort_keys)["name"].alias("best"), "options"
            )
            .select("member_no", "best", F.inline_outer("options"))
            .select(
                "campaign",
                "member_no",
                "churn_if_left",
                "churn_if_contacted",
                "uplift",
                (F.col("uplift") * fee).alias("expected_revenue"),
                "evidence",
                as_indicator(F.col("campaign").eqNullSafe(F.col("best"))).alias(
                    "is_recommended"
                ),
            )
        )

    def check(self, holdout_df: DataFrame) -> DataFrame:
        """Compare predicted and observed uplift on renewals held out from training.

        Each campaign's renewals are split at their mean predicted uplift. A useful model shows
        the larger observed effect where ``is_promising`` is 1.
        """
        scored = self.with_uplift(holdout_df)
        mean_uplift = scored.groupBy("campaign").agg(
            F.avg("uplift").alias("mean_uplift")
        )
        flagged_df = join_group_stats(scored, mean_uplift, ["campaign"]).withColumn(
            "is_promising", as_indicator(F.col("uplift") > F.col("mean_uplift"))
        )
        keys = ["campaign", "is_promising"]
        predicted_df = flagged_df.groupBy(*keys).agg(
            F.avg("uplift").alias("predicted_uplift")
        )
        observed = F.col("control_churn") - F.col("treated_churn")
        return predicted_df.join(compute_win_back(flagged_df, *keys), keys).select(
            *keys,
            "treated",
            "controls",
            "predicted_uplift",
            observed.alias("observed_uplift"),
        )
