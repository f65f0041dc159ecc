"""Z-score standardization and the rule-based churn score that uses it."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.numeric import (
    clip,
    finite_or_null,
    as_indicator,
    mean_and_variance,
)
from holdfast.schemas import RFM_COLUMNS

Z_SCORE_COLUMNS = ("recency_z", "frequency_z", "monetary_z")


class ScalerStats(NamedTuple):
    """The mean and population standard deviation of a measure."""

    mean: float
    deviation: float

    def steps(self, difference: Column) -> Column:
        """Scale a difference by the standard deviation; return 0 for a constant measure."""
        return (
            difference / self.deviation if self.deviation else F.abs(difference) * 0.0
        )

    def z_score(self, value: Column) -> Column:
        """Return the signed number of standard deviations between a value and the mean."""
        return self.steps(value - self.mean)


def fit_scaler_stats(
    df: DataFrame, measures: Sequence[str] = RFM_COLUMNS
) -> dict[str, ScalerStats]:
    """Compute the mean and standard deviation of each measure's finite values in one scan."""
    values = [finite_or_null(F.col(name).cast("double")) for name in measures]
    moments = df.agg(*map(mean_and_variance, values)).first()
    return {
        name: ScalerStats(mean or 0.0, math.sqrt(variance or 0.0))
        for name, (mean, variance) in zip(measures, moments, strict=True)
    }


def with_z_scores(members: DataFrame) -> DataFrame:
    """Add ``recency_z``, ``frequency_z`` and ``monetary_z`` by standardizing the RFM columns."""
    scalers = fit_scaler_stats(members)
    return members.withColumns(
        {
            z: scalers[name].z_score(F.col(name))
            for z, name in zip(Z_SCORE_COLUMNS, RFM_COLUMNS, strict=True)
        }
    )


def with_churn_signals(
    members: DataFrame, z_limit: float = policy.SPEND_Z_LIMIT
) -> DataFrame:
    """Add the scorecard features: the flags ``card``, ``low`` and ``high``, and ``spend_z``."""
    scaler = fit_scaler_stats(members, ["monetary_annual"])["monetary_annual"]
    return members.withColumns(
        {
            "card": F.col("has_credit_card"),
            "low": as_indicator(F.col("visit_frequency") == "low"),
            "high": as_indicator(F.col("visit_frequency") == "high"),
            "spend_z": clip(
                scaler.z_score(finite_or_null("monetary_annual")), -z_limit, z_limit
            ),
        }
    )


def with_rule_score(
    members: DataFrame, weights: policy.Scorecard = policy.SCORECARD
) -> DataFrame:
    """Add the scorecard features and ``rule_score``, a churn estimate that needs no training."""
    score = (
        F.lit(weights.base)
        + weights.card * F.col("card")
        + weights.low_visits * F.col("low")
        + weights.high_visits * F.col("high")
        + weights.spend * F.col("spend_z")
    )
    return with_churn_signals(members).withColumn(
        "rule_score", clip(score, weights.floor, weights.ceiling)
    )
