"""Calibrate predicted churn probabilities against observed churn rates."""

from functools import partial, reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.numeric import clip
from holdfast.runtime import run_concurrently, materialize

FOLDS = 5


def calibrate_out_of_fold(
    scored_df: DataFrame, num_folds: int = FOLDS, fee: float = policy.ANNUAL_FEE
) -> DataFrame:
    """Calibrate each member's probability with an isotonic regression fitted on the other folds.

    The fit is exact. Rows with equal probabilities are pre-aggregated, and MLlib pools them within
    range partitions on the executors, so only the pools are merged at the end. A fold gets nulls if
    the other folds have no labelled rows.
    """
    fold_col = F.pmod("member_no", F.lit(num_folds)).cast("int").alias("fold")
    valid_df = scored_df.filter(F.col("churn_probability").isNotNull())
    folds_df = materialize(
        valid_df.select("member_no", fold_col, "churned", "churn_probability")
    )

    def calibrate_fold(fold: int) -> DataFrame:
        holdout_df = folds_df.filter(F.col("fold") == fold)
        train_df = folds_df.filter(F.col("fold") != fold)
        churn_rates_df = materialize(
            train_df.dropna()
            .groupBy("churn_probability")
            .agg(F.avg("churned").alias("label"), F.count("*").alias("weight"))
        )
        if churn_rates_df.isEmpty():
            return holdout_df.withColumn("prediction", F.lit(None).cast("double"))
        estimator = IsotonicRegression(
            featuresCol="churn_probability", weightCol="weight"
        )
        return estimator.fit(churn_rates_df).transform(holdout_df)

    fold_results = run_concurrently(
        folds_df.sparkSession,
        [partial(calibrate_fold, fold) for fold in range(num_folds)],
    )
    probability = clip(F.col("prediction"), 0.0, 1.0)
    return reduce(DataFrame.unionByName, fold_results).select(
        *folds_df.columns,
        probability.alias("calibrated_probability"),
        (fee * probability).alias("expected_fee_loss"),
    )


def summarize_calibration(
    calibrated_df: DataFrame, fee: float = policy.ANNUAL_FEE
) -> DataFrame:
    """Return one row of mean squared error and total expected fee loss, before and after calibration."""
    metrics = []
    for stage, col_name in {
        "before": "churn_probability",
        "after": "calibrated_probability",
    }.items():
        metrics += [
            F.avg((F.col(col_name) - F.col("churned")) ** 2).alias(
                f"squared_error_{stage}"
            ),
            F.sum(fee * F.col(col_name)).alias(f"expected_fee_loss_{stage}"),
        ]
    return calibrated_df.agg(*metrics)
