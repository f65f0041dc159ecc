"""Tests for exact ranks, percentiles and running totals against NumPy and pandas references."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdfast.operators import ranking
from holdfast.operators.order_statistics import (
    RankTarget,
    at_or_above,
    at_or_below,
    compute_exact_percentiles,
    find_values_at_ranks,
)
from tests.support import CLUSTER_LIKE_CONF, assert_rows_equal, settings

# Group sizes on both sides of each threshold where the bracket width changes.
GROUP_SIZES = [1, 2, 21, 399, 400, 29_999, 30_000, 250_000]
DISTRIBUTIONS = {
    "distinct": "xxhash64(id)",
    "ascending": "id",
    "one_hot_value": "if(id % 3 = 0, 500, pmod(xxhash64(id), 1000))",
    "constant": "7L",
    "closer_than_doubles": "shiftleft(1L, 61) + pmod(xxhash64(id), 100000)",
}


def create_groups_df(spark, value_expr):
    df = spark.range(max(GROUP_SIZES), numPartitions=13).withColumn(
        "size", F.explode(F.lit(GROUP_SIZES))
    )
    return df.where("id < size").select("size", F.expr(value_expr).alias("x"))


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_values_at_ranks_are_exact(spark, shape):
    df = create_groups_df(spark, DISTRIBUTIONS[shape])
    quantiles = [
        Fraction(0),
        Fraction(1, 5),
        Fraction(1, 2),
        Fraction(85, 100),
        Fraction(1),
    ]
    targets = [
        make_target(q) for q in quantiles for make_target in (at_or_below, at_or_above)
    ]
    result = find_values_at_ranks(df, F.col("x"), targets, ["size"]).collect()

    sorted_values = {
        size: np.sort(group.x) for size, group in df.toPandas().groupby("size")
    }
    assert len(result) == len(GROUP_SIZES) * len(targets)
    for row in result:
        values = sorted_values[row.size]
        assert (row.n, row.value) == (row.size, values[row.rank - 1])
        assert (row.smaller, row.equal) == (
            (values < row.value).sum(),
            (values == row.value).sum(),
        )


def test_percentile_interpolation_matches_numpy(spark):
    df = create_groups_df(spark, "exp(randn(3))")
    percentiles = {"median": Fraction(1, 2), "high": Fraction(85, 100)}
    expected = [
        (size, size, *np.percentile(group.x, [50, 85]).tolist())
        for size, group in df.toPandas().groupby("size")
    ]
    assert_rows_equal(
        compute_exact_percentiles(df, F.col("x"), percentiles, ["size"]), expected
    )


def test_percentiles_are_exact_after_merging_many_quantile_sketches(spark):
    df = spark.range(3_000_001, numPartitions=1_000)
    permuted_id = F.col("id") * 7_919 % 3_000_001
    result = compute_exact_percentiles(
        df, permuted_id, {"low": Fraction(1, 5), "high": Fraction(85, 100)}
    )
    assert_rows_equal(result, [(3_000_001, 600_000.0, 2_550_000.0)])


def test_rank_outside_quantile_bracket_raises(spark):
    result = find_values_at_ranks(
        spark.range(50_000), F.col("id"), [RankTarget(0.9, F.lit(5))]
    )
    with pytest.raises(PySparkException, match="outside the bracket"):
        result.collect()


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame with half the rows in one group and a few null group keys."""
    group = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 11 > 0, F.col("id") % 7)
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark.range(20_000).select(
            "id", group.alias("group"), F.pmod(F.xxhash64("id"), F.lit(50)).alias("x")
        )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_ranks_and_running_totals_span_range_partitions(skewed, by):
    order_by = [F.desc("x"), "id"]
    ranked_df = ranking.with_running_totals(
        ranking.with_rank(skewed, order_by, by), ["x"], order_by, by
    )
    result = (
        ranked_df.toPandas()
        .assign(everyone=0)
        .sort_values(["x", "id"], ascending=[False, True])
    )
    groups = result.groupby(by or "everyone", dropna=False).x
    assert len(result) == 20_000
    assert (result["rank"] == groups.cumcount() + 1).all()
    assert (result.n == groups.transform("size")).all()
    assert (result.running_x == groups.cumsum()).all()
    assert (result.total_x == groups.transform("sum")).all()


def test_skewed_group_is_split_across_range_partitions(skewed):
    sizes = (
        ranking.range_partition(skewed, ["x", "id"], ["group"])
        .groupBy(ranking.RANGE_PARTITION_COLUMN)
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 20_000 / 5


def test_get_latest_per_key_keeps_latest_row_with_nulls(spark):
    rows = [(1, None, "seed"), (1, 2, None), (1, 1, "old"), (2, None, "seed")]
    df = spark.createDataFrame(rows, "key int, version int, value string")
    assert_rows_equal(
        ranking.get_latest_per_key(df, ["key"], ["version"]), [rows[1], rows[3]]
    )
