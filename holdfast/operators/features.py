"""Feature engineering for the churn model's thirteen input features."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_indicator
from holdfast.operators import rfm
from holdfast.operators.ranking import build_label_encoding
from holdfast.operators.small_tables import join_group_stats

# The model's input columns, in feature vector order.
FEATURES = (
    "has_credit_card",
    "visit_freq_enc",
    "recency_days",
    "frequency_annual",
    "monetary_annual",
    "avg_transaction_value",
    "r",
    "f",
    "m",
    "rfm_score",
    "rfm_recency_x_freq",
    "spend_per_visit",
    "is_high_value",
)


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoder fitted on the full member base: RFM quintile edges and visit band label encoding.

    ``band_codes`` maps ``visit_frequency`` to ``visit_freq_enc`` and may be arbitrarily large.
    """

    edges: rfm.QuintileEdges
    band_codes: DataFrame

    @classmethod
    def fit(cls, members: DataFrame) -> "FeatureEncoder":
        """Fit edges and codes on complete member records. Bands are encoded in code point order."""
        band_codes = build_label_encoding(members, "visit_frequency", "visit_freq_enc")
        return cls(rfm.compute_exact_edges(members), band_codes)

    def ranked_over(self, members: DataFrame) -> "FeatureEncoder":
        """Return a copy with the same band codes and quintile edges refitted on ``members``."""
        return replace(self, edges=rfm.compute_exact_edges(members))

    def for_new_records(self) -> "FeatureEncoder":
        """Return a copy without edge tie-breakers, so each record can be encoded independently."""
        return replace(self, edges=rfm.drop_tie_breakers(self.edges))

    def transform(self, members: DataFrame) -> DataFrame:
        """Add the encoded and derived feature columns. An unknown band is encoded as null."""
        with_band_codes = join_group_stats(
            members.drop("visit_freq_enc"), self.band_codes, ["visit_frequency"]
        )
        encoded_df = rfm.with_rfm_scores(with_band_codes, self.edges).withColumn(
            "is_high_value", as_indicator(F.col("member_tier") == "Gold")
        )
        return with_derived_features(encoded_df)


def spend_per_visit() -> Column:
    """Return annual spend divided by (visits + 1), which avoids division by zero."""
    return F.col("monetary_annual") / (F.col("frequency_annual") + 1.0)


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add or recompute the features that are derived from other features."""
    return df.withColumns(
        {
            "rfm_score": F.col("r") + F.col("f") + F.col("m"),
            "rfm_recency_x_freq": F.col("r") * F.col("f"),
            "spend_per_visit": spend_per_visit(),
        }
    )
