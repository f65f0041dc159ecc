"""Exact-size random splits, stratified by churn label.

Members are ordered by a seeded hash of the member number, and each class is split at the hash
with the target rank. The result is deterministic regardless of partitioning or task retries, and
member rows are not shuffled.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.numeric import ceil_div, as_indicator
from holdfast.operators.order_statistics import RankTarget, compute_cut_points
from holdfast.operators.small_tables import join_group_stats

HOLDOUT_FRACTION = Fraction(1, 5)


def lot(seed: int = policy.SEED) -> Column:
    """Return a member's pseudorandom sort key. XXH64 is one-to-one on bigints, so keys never tie."""
    return F.xxhash64(F.lit(seed), F.col("member_no"))


def allocate_holdout_sizes(
    class_sizes: Mapping[int, int], share: Fraction
) -> dict[int, int]:
    """Allocate the holdout across classes using the largest remainder method.

    The total holdout size is rounded up, and ties go to the lowest label.
    """
    member_count = sum(class_sizes.values())
    holdout_size = math.ceil(member_count * share)
    exact_quotas = {
        label: Fraction(holdout_size * size, member_count)
        for label, size in class_sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    labels_by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in labels_by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_holdout(
    labelled: DataFrame, share: Fraction = HOLDOUT_FRACTION, seed: int = policy.SEED
) -> DataFrame:
    """Add ``is_holdout``, set to 1 for the share of each ``churned`` class held out of training."""
    class_sizes = dict(labelled.groupBy("churned").count().collect())
    quota = F.lit(None)
    for label, size in allocate_holdout_sizes(class_sizes, share).items():
        quota = F.when(F.col("churned") == label, size).otherwise(quota)
    cutoffs = compute_cut_points(
        labelled, lot(seed), {"last_lot": RankTarget(float(share), quota)}, ["churned"]
    )
    is_holdout = F.when(lot(seed) <= F.col("last_lot"), 1).otherwise(0)
    return join_group_stats(labelled, cutoffs.drop("n"), ["churned"]).select(
        *labelled.columns, is_holdout.alias("is_holdout")
    )


def with_folds(labelled: DataFrame, n_folds: int, seed: int = policy.SEED) -> DataFrame:
    """Add a 1-based ``fold``. Within each ``churned`` class, fold sizes differ by at most one."""
    targets = {
        f"last_lot_{fold}": RankTarget(
            fold / n_folds, ceil_div(F.col("n") * fold, n_folds)
        )
        for fold in range(1, n_folds)
    }
    cutoffs = compute_cut_points(labelled, lot(seed), targets, ["churned"])
    fold = sum((as_indicator(lot(seed) > F.col(name)) for name in targets), F.lit(1))
    return join_group_stats(labelled, cutoffs.drop("n"), ["churned"]).select(
        *labelled.columns, fold.alias("fold")
    )
