"""Tests for the DataFrame helpers used by the text operators."""

from pyspark.sql import functions as F

from holdfast.llm.frames import bloom_prefilter, settle


def test_settle_restores_config_and_leaves_no_active_stages(spark):
    original_conf = spark.conf.getAll
    slow_df = spark.range(40, numPartitions=2).select(
        F.hash(F.repeat("id", 10**7)).alias("key")
    )
    empty_df = spark.range(9).filter("id * id < 0").select(F.col("id").alias("key"))
    result = settle(slow_df.join(empty_df.hint("merge"), "key"))
    assert spark.conf.getAll == original_conf
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert spark.sparkContext.statusTracker().getActiveStageIds() == []
    assert result.isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = bloom_prefilter(
        spark.range(100_000), F.col("id"), spark.range(0, 100_000, 100)
    )
    assert filtered.filter("id % 100 = 0").count() == 1000 and filtered.count() < 1050
