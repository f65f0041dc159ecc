"""Tune the churn model's tree depth with cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_indicator
from holdfast.models.churn import Boosting, with_prediction
from holdfast.operators.evaluation import score_quality
from holdfast.operators.features import FEATURES
from holdfast.operators.small_tables import join_group_stats, with_row_number
from holdfast.operators.splits import with_folds
from holdfast.runtime import run_concurrently, materialize


def cross_validate_depths(
    features_df: DataFrame, boosting: Boosting, depths: Sequence[int], num_folds: int
) -> DataFrame:
    """Return each member's out-of-fold probability per depth, with that depth's mean ROC AUC.

    MLlib's ``CrossValidator`` neither stratifies its folds nor returns the predictions.
    """
    df = materialize(
        with_folds(features_df.select("member_no", "churned", *FEATURES), num_folds)
    )

    def predict_out_of_fold(depth: int, fold: int) -> DataFrame:
        classifier = replace(boosting, depth=depth).fit(
            df.filter(F.col("fold") != fold)
        )
        return with_prediction(df.filter(F.col("fold") == fold), classifier).select(
            F.lit(depth).alias("tree_depth"),
            "member_no",
            "churned",
            "fold",
            "churn_probability",
        )

    jobs = [
        partial(predict_out_of_fold, depth, fold)
        for depth in sorted(depths, reverse=True)
        for fold in range(1, num_folds + 1)
    ]
    scores = materialize(
        reduce(DataFrame.unionByName, run_concurrently(df.sparkSession, jobs))
    )
    auc_by_depth = (
        score_quality(scores, ["tree_depth", "fold"])
        .groupBy("tree_depth")
        .agg(F.avg("roc_auc").alias("mean_auc"))
    )
    depth_summary = with_row_number(
        auc_by_depth, F.desc("mean_auc"), "tree_depth"
    ).select(*auc_by_depth.columns, as_indicator(F.col("row_no") == 1).alias("is_best"))
    return join_group_stats(scores, depth_summary, ["tree_depth"])
