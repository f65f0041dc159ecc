"""Training, scoring and persistence for the churn classifier."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.errors import MissingInputError, SchemaError
from holdfast.functions.members import is_at_risk
from holdfast.functions.numeric import as_indicator
from holdfast.models.training import (
    DEFAULT_TRAINING_TASKS,
    build_assembler,
    build_training_vectors,
)
from holdfast.operators.features import FEATURES, FeatureEncoder
from holdfast.operators.rfm import QuintileEdge
from holdfast.operators.small_tables import join_group_stats
from holdfast.operators.splits import with_holdout
from holdfast.operators.validation import SCORING_COLUMNS, filter_complete_members
from holdfast.runtime import run_concurrently, materialize
from holdfast.schemas import MEMBERS_SCHEMA, enforce_schema
from holdfast.sources import files
from holdfast.sources.tables import overwrite_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees without class weights.

    ``spread`` is the number of tasks for a medium-sized training set. Increase it for more
    parallelism; like the seed, it changes which rows each tree samples.
    """

    trees: int = 300
    depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.8
    seed: int = policy.SEED
    spread: int = DEFAULT_TRAINING_TASKS

    def fit(self, labelled_df: DataFrame) -> PipelineModel:
        """Fit on a DataFrame with the feature columns and the ``churned`` label."""
        estimator = GBTClassifier(
            labelCol="churned",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            seed=self.seed,
        )
        vectors = build_training_vectors(
            labelled_df, FEATURES, "churned", spread=self.spread
        )
        return PipelineModel([build_assembler(FEATURES), estimator.fit(vectors)])


@dataclass(frozen=True)
class BalancedForest:
    """A random forest with class weights that give churners and non-churners equal total weight."""

    trees: int = 200
    depth: int = 7
    seed: int = policy.SEED
    spread: int = DEFAULT_TRAINING_TASKS

    def fit(self, labelled_df: DataFrame) -> PipelineModel:
        """Fit on a DataFrame with the feature columns and the ``churned`` label."""
        churn_rate = F.col("churn_rate")
        class_frequency = F.when(F.col("churned") == 1, churn_rate).otherwise(
            1 - churn_rate
        )
        churn_rate_df = labelled_df.agg(F.avg("churned").alias("churn_rate"))
        weighted_df = join_group_stats(labelled_df, churn_rate_df).withColumn(
            "weight", 0.5 / class_frequency
        )
        estimator = RandomForestClassifier(
            labelCol="churned",
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            seed=self.seed,
        )
        vectors = build_training_vectors(
            weighted_df, FEATURES, "churned", "weight", spread=self.spread
        )
        return PipelineModel([build_assembler(FEATURES), estimator.fit(vectors)])


Learner = Boosting | BalancedForest

# The production model, and a lighter one for analyses that train or score repeatedly.
FULL_BOOSTING = Boosting()
LIGHT_BOOSTING = Boosting(trees=30, depth=4, learning_rate=0.1)
BALANCED_FOREST = BalancedForest()


def with_prediction(
    features_df: DataFrame,
    classifier: PipelineModel,
    threshold: float = policy.AT_RISK_THRESHOLD,
) -> DataFrame:
    """Add ``churn_probability`` and ``churn_predicted``; null for a band unseen in training."""
    features_df = features_df.drop("churn_probability")
    probability = F.when(
        F.col("visit_freq_enc").isNotNull(), vector_to_array("probability")[1]
    )
    return (
        classifier.transform(features_df)
        .select(*features_df.columns, probability.alias("churn_probability"))
        .withColumn("churn_predicted", as_indicator(is_at_risk(threshold=threshold)))
    )


@dataclass(frozen=True)
class ChurnModel:
    """A classifier bundled with the quintile edges and band codes from its training data.

    ``settings`` holds the learner's hyperparameters, which reproduce the fit on the same members.
    """

    encoder: FeatureEncoder
    classifier: PipelineModel
    settings: dict[str, float]

    @classmethod
    def fit(cls, members: DataFrame, learner: Learner) -> "ChurnModel":
        """Fit the encoder on all given members and train the classifier on the labelled ones."""
        encoder = FeatureEncoder.fit(members)
        labelled_df = encoder.transform(members).filter(F.col("churned").isNotNull())
        return cls(encoder, learner.fit(labelled_df), asdict(learner))

    def score_table(self, members: DataFrame) -> DataFrame:
        """Score the scorable rows of a member table, recomputing quintiles over those rows."""
        scorable_df = _filter_scorable(members)
        features_df = self.encoder.ranked_over(scorable_df).transform(scorable_df)
        return with_prediction(features_df, self.classifier)

    def score_records(self, records: DataFrame) -> DataFrame:
        """Score each record independently using the training quintiles. Supports streaming input."""
        features_df = self.encoder.for_new_records().transform(
            _filter_scorable(records)
        )
        return with_prediction(features_df, self.classifier)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier, feature list, band codes and edges, overwriting any existing model."""
        self.classifier.write().overwrite().save(files.join(model_dir, "classifier"))
        overwrite_table(self.encoder.band_codes, model_dir, "band_codes")
        metadata = {
            "classifier_uid": self.classifier.uid,
            "features": FEATURES,
            "settings": self.settings,
            "quintile_edges": self.encoder.edges,
        }
        files.write_json(spark, files.join(model_dir, "model.json"), metadata)
        logger.info("Saved the model to %s", model_dir)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether a save to this directory has ever completed."""
        return files.read_json(spark, files.join(model_dir, "model.json")) is not None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ChurnModel":
        """Load a saved model, raising an error if its artifacts come from different saves."""
        missing_error = MissingInputError(
            f"{model_dir} holds no complete model; run churn_model first"
        )
        metadata = files.read_json(spark, files.join(model_dir, "model.json"))
        artifact_paths = [
            files.join(model_dir, name) for name in ("classifier", "band_codes")
        ]
        if metadata is None or not all(
            files.exists(spark, path) for path in artifact_paths
        ):
            raise missing_error
        if tuple(metadata["features"]) != FEATURES:
            raise SchemaError(
                f"The model in {model_dir} needs other features: {metadata['features']}"
            )
        classifier = PipelineModel.load(files.join(model_dir, "classifier"))
        if classifier.uid != metadata["classifier_uid"]:
            raise missing_error
        edges = {
            measure: [QuintileEdge(*edge) for edge in raw_edges]
            for measure, raw_edges in metadata["quintile_edges"].items()
        }
        # Materialize the band codes so they remain valid if a later save overwrites this directory.
        band_codes = materialize(
            spark.read.parquet(files.join(model_dir, "band_codes"))
        )
        return cls(FeatureEncoder(edges, band_codes), classifier, metadata["settings"])


def _filter_scorable(members: DataFrame) -> DataFrame:
    enforce_schema(
        members,
        [MEMBERS_SCHEMA[name] for name in SCORING_COLUMNS],
        "The table to score",
    )
    return filter_complete_members(members, SCORING_COLUMNS)


@dataclass(frozen=True)
class TrainingSet:
    """Complete member rows with their features and ``is_holdout``, materialized for reuse."""

    encoder: FeatureEncoder
    rows: DataFrame

    @classmethod
    def of(cls, members: DataFrame) -> "TrainingSet":
        """Encode the complete rows of a member table and flag a stratified 20% holdout."""
        complete_df = filter_complete_members(members)
        encoder, split_df = run_concurrently(
            members.sparkSession,
            [
                partial(FeatureEncoder.fit, complete_df),
                partial(with_holdout, complete_df),
            ],
        )
        return cls(encoder, materialize(encoder.transform(split_df)))

    def fit(self, learner: Learner) -> ChurnModel:
        """Train on the non-holdout rows."""
        classifier = learner.fit(self.rows.filter(F.col("is_holdout") == 0))
        return ChurnModel(self.encoder, classifier, asdict(learner))

    def scored_by(self, models: Mapping[str, ChurnModel]) -> DataFrame:
        """Add a probability column named after each model, using its band codes and this set's quintiles."""
        result_df = self.rows
        for name, model in models.items():
            features_df = replace(model.encoder, edges=self.encoder.edges).transform(
                result_df
            )
            scored_df = with_prediction(features_df, model.classifier).drop(
                "churn_predicted"
            )
            result_df = scored_df.withColumnRenamed("churn_probability", name)
        return result_df


def select_holdout(df: DataFrame) -> DataFrame:
    """Return the holdout rows, which are excluded from training."""
    return df.filter(F.col("is_holdout") == 1)
