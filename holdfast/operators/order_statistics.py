"""Exact percentiles and k-th smallest values, without sorting or shuffling the input rows.

Spark's exact ``percentile`` collects all values of a group in one task. Instead, a first scan
builds a quantile sketch per group to get lower and upper bounds for each target rank. A second
scan counts the values below and above the bounds, and each distinct value between them. Only these
counts are shuffled and sorted: a few ten-thousandths of a group, with one row per distinct value.
For very large groups, the counts are range-partitioned and summed across multiple tasks.

The input is scanned twice, so materialize it first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import ceil_div, double_array_literal, int_div
from holdfast.operators.ranking import with_running_totals
from holdfast.operators.small_tables import join_group_stats, collect_if_small

# The sketch's rank error is at most 1 / SKETCH_ACCURACY of the group size.
SKETCH_ACCURACY = 10_000
# Up to this group size, each target has at most 60,000 value counts, which a single task sums.
MAX_UNSLICED_GROUP = 100_000_000
# Pairs of (half-width of the bounds as a fraction of the group, minimum group size for which it
# covers the sketch error plus three ranks). The last entry spans the whole of a very small group.
_MARGINS = ((0.0002, 30_000), (0.01, 400), (1.0, 0))


@dataclass(frozen=True)
class RankTarget:
    """A rank to look up in each group.

    ``rank`` is 1-based in ascending order. It may reference the grouping columns and the group size
    ``n``, and is null for groups to skip. ``share * n`` must be within two ranks of it.
    """

    share: float
    rank: Column


def at_or_below(percentile: Fraction) -> RankTarget:
    """Return the target for the largest value at or below the linearly interpolated percentile.

    A value in the group exceeds the percentile if and only if it exceeds this value, so comparing
    against it avoids the rounding error of interpolation.
    """
    position = int_div((F.col("n") - 1) * percentile.numerator, percentile.denominator)
    return RankTarget(float(percentile), position + 1)


def at_or_above(percentile: Fraction) -> RankTarget:
    """Return the target for the smallest value at or above the linearly interpolated percentile."""
    position = ceil_div((F.col("n") - 1) * percentile.numerator, percentile.denominator)
    return RankTarget(float(percentile), position + 1)


def find_values_at_ranks(
    df: DataFrame, value: Column, targets: Sequence[RankTarget], by: Sequence[str] = ()
) -> DataFrame:
    """Find the value at each target rank among the non-null values of each group.

    Returns the ``by`` columns, ``target`` (its index), ``n``, ``rank``, the ``value`` at that
    rank, and the counts of ``smaller`` and ``equal`` values.
    """
    values = df.select(*by, value.alias("value")).filter(F.col("value").isNotNull())
    bounds = _compute_rank_bounds(values, targets, by)
    local_bounds = collect_if_small(bounds)
    needs_range_partitioning = (
        local_bounds is None
        or max(local_bounds["n"].to_pylist(), default=0) > MAX_UNSLICED_GROUP
    )
    if local_bounds is not None:
        bounds = df.sparkSession.createDataFrame(local_bounds, bounds.schema)
    values_with_bounds = join_group_stats(values, bounds.drop("n"), by).select(
        *by, "value", F.inline("brackets")
    )
    # The sketch uses doubles, so compare to the bounds as doubles; counted values keep their type.
    double_value = F.col("value").cast("double")
    side = (
        F.when(double_value < F.col("low"), -1)
        .when(double_value > F.col("high"), 1)
        .otherwise(0)
    )
    target_keys = [*by, "target", "n", "rank"]
    value_counts = values_with_bounds.groupBy(
        *target_keys,
        side.alias("_side"),
        F.when(side == 0, F.col("value")).alias("value"),
    ).agg(F.count("*").alias("equal"))

    order = ["_side", "value"]
    if needs_range_partitioning:
        cumulative_counts = with_running_totals(
            value_counts, ["equal"], order, target_keys
        )
    else:
        cumulative_window = Window.partitionBy(*target_keys).orderBy(*order)
        cumulative_counts = value_counts.withColumn(
            "running_equal", F.sum("equal").over(cumulative_window)
        )
    ranked_df = cumulative_counts.withColumn(
        "smaller", F.col("running_equal") - F.col("equal")
    )
    value_or_error = F.coalesce(
        "value", F.raise_error("A rank lies outside the bracket of its share")
    )
    return ranked_df.filter(
        (F.col("rank") - F.col("smaller")).between(1, F.col("equal"))
    ).select(*target_keys, value_or_error.alias("value"), "smaller", "equal")


def _compute_rank_bounds(
    values: DataFrame, targets: Sequence[RankTarget], by: Sequence[str]
) -> DataFrame:
    """Return each group's size ``n`` and an array of each target's rank and value bounds."""
    quantile_levels = [
        min(1.0, max(0.0, target.share + direction * margin))
        for margin, _ in _MARGINS
        for target in targets
        for direction in (-1, 1)
    ]
    endpoints = F.percentile_approx(
        F.col("value").cast("double"),
        double_array_literal(quantile_levels),
        SKETCH_ACCURACY,
    )
    sketches = values.groupBy(*by).agg(F.count("*").alias("n"), endpoints.alias("ends"))
    margin_index = F.coalesce(
        *[F.when(F.col("n") >= min_size, i) for i, (_, min_size) in enumerate(_MARGINS)]
    )

    def build_bounds(rank: Column, target_index: Column) -> Column:
        # ``ends`` is ordered like ``quantile_levels``: by margin, then target, then low/high bound.
        low_index = (margin_index * len(targets) + target_index) * 2
        return F.struct(
            target_index.alias("target"),
            "n",
            rank.alias("rank"),
            F.col("ends")[low_index].alias("low"),
            F.col("ends")[low_index + 1].alias("high"),
        )

    bounds = F.transform(
        F.array(*[target.rank.cast("bigint") for target in targets]), build_bounds
    )
    applicable_bounds = F.filter(bounds, lambda x: x["rank"].isNotNull())
    return sketches.select(*by, "n", applicable_bounds.alias("brackets"))


def compute_cut_points(
    df: DataFrame,
    value: Column,
    targets: Mapping[str, RankTarget],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with its size ``n`` and a column for each named target."""
    target_values = find_values_at_ranks(df, value, list(targets.values()), by)
    cut_points = [
        F.max(F.when(F.col("target") == index, F.col("value"))).alias(name)
        for index, name in enumerate(targets)
    ]
    return target_values.groupBy(*by).agg(F.max("n").alias("n"), *cut_points)


def compute_exact_percentiles(
    df: DataFrame,
    value: Column,
    percentiles: Mapping[str, Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with its size ``n`` and each linearly interpolated percentile."""
    targets = {}
    percentile_columns = []
    for name, percentile in percentiles.items():
        targets[f"{name}_below"] = at_or_below(percentile)
        targets[f"{name}_above"] = at_or_above(percentile)
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        remainder = (F.col("n") - 1) * percentile.numerator % percentile.denominator
        weight = remainder / percentile.denominator
        percentile_columns.append((lower + (upper - lower) * weight).alias(name))
    return compute_cut_points(df, value, targets, by).select(
        *by, "n", *percentile_columns
    )
