"""Tests that tables are broadcast only when they pass a size check."""

import pytest
from pyspark.sql import functions as F

from holdfast.operators import small_tables
from tests.support import CLUSTER_LIKE_CONF, get_physical_plan, settings


@pytest.mark.parametrize(("groups", "is_broadcast"), [(10, True), (100_001, False)])
def test_join_group_stats_preserves_rows_with_and_without_broadcast(
    spark, groups, is_broadcast
):
    df = spark.range(2 * groups).select(
        F.nullif(F.col("id") % groups, F.lit(0)).alias("key")
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        joined = small_tables.join_group_stats(df, df.groupBy("key").count(), ["key"])
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast
        assert joined.filter("count = 2").count() == 2 * groups


def test_table_with_few_large_rows_is_not_broadcast(spark):
    wide_df = spark.range(40).select(F.repeat(F.lit("x"), 2**20).alias("text"))
    assert small_tables.broadcast_if_small(wide_df) is wide_df
