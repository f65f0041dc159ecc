"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from holdfast.models import clustering
from holdfast.operators import campaign_effects, order_statistics, receipts, segments
from holdfast.plans import (
    campaigns,
    dashboard,
    evaluation,
    insights,
    members,
    modelling,
    segmentation,
)
from holdfast.runtime import materialize
from holdfast.sources.batch_table import BatchTable
from holdfast.streaming.receipts import CampaignConversions, DailyTierSpend
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)

# Lower the AQE thresholds so a few hundred kilobytes trigger the same skew handling as gigabytes.
SKEW_JOIN_CONF = {
    **CLUSTER_LIKE_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize(
    "job",
    [segmentation.rfm_score, modelling.feature_matrix, modelling.stratified_split],
)
def test_scoring_and_splitting_avoid_shuffle(spark, sample_dir, job):
    with settings(spark, CLUSTER_LIKE_CONF):
        assert not re.search(
            r"\b(Exchange|Sort|Window)\b", get_physical_plan(job(spark, sample_dir))
        )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (
            dashboard.dash_overview,
            ["segment", "model_version", "member_id", "member_tier"],
        ),
        (insights.cohort_activity, ["received_at", "store_no", "till_note", "remarks"]),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, job, unread):
    schemas = re.findall("ReadSchema: (.*)", get_physical_plan(job(spark, sample_dir)))
    assert schemas and not [name for name in unread if name in " ".join(schemas)]


def test_store_outreach_applies_top_n_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(campaigns.store_outreach_list(spark, sample_dir))
    assert "row_number(), 10, Partial" in plan


def test_latest_score_avoids_sort_aggregate(spark, sample_dir):
    assert "SortAggregate" not in get_physical_plan(
        campaigns.at_risk_high_value(spark, sample_dir)
    )


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(5_000_000, 10), (50_000_000, 100)])
def test_audit_bounds_receipts_per_partition(spark, n_rows, n_tasks):
    numeric_cols = dict.fromkeys(
        ["receipt_id", "member_no", "store_no", "amount_cents"], F.col("id")
    )
    timestamp_cols = dict.fromkeys(
        ["bought_at", "received_at"], F.expr("TIMESTAMP_NTZ '2025-01-01'")
    )
    purchases, lookup_df = (
        spark.range(n).withColumns(numeric_cols | timestamp_cols) for n in (n_rows, 3)
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_physical_plan(
            receipts.audit_deliveries(purchases, lookup_df, lookup_df)
        )
    assert re.search(rf"hashpartitioning\(receipt_id#\d+L, {n_tasks}\)", plan)
    assert not re.search(r"\bSort\b", plan)


def test_best_campaign_selection_avoids_member_shuffle(spark, messy_dir):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_physical_plan(campaigns.campaign_uplift_model(spark, messy_dir))
    assert not re.search(r"\b(Exchange|Sort|Window)\b", plan.partition("Subqueries")[0])


def test_kmeans_restarts_reuse_cached_vectors(spark, messy_dir, monkeypatch):
    cache_flags, fit_once = [], clustering._fit_once

    def fit_spy(vectors, *args):
        cache_flags.append(vectors.storageLevel.useMemory)
        return fit_once(vectors, *args)

    monkeypatch.setattr(clustering, "_fit_once", fit_spy)
    segmentation.segment_count_sweep(spark, messy_dir, most_clusters=2, starts=2)
    assert cache_flags == [True, True]


def test_spend_quantiles_aggregate_large_groups_in_slices(
    spark, messy_dir, monkeypatch
):
    expected = members.spend_quantiles(spark, messy_dir).collect()
    monkeypatch.setattr(order_statistics, "MAX_UNSLICED_GROUP", 10)
    with settings(spark, CLUSTER_LIKE_CONF):
        sliced = members.spend_quantiles(spark, messy_dir)
        assert "Window" not in get_physical_plan(sliced)
        assert_rows_equal(sliced, expected)


def test_segment_separation_is_independent_of_block_size(spark, messy_dir, monkeypatch):
    expected = segmentation.segment_separation(spark, messy_dir).collect()
    monkeypatch.setattr(segments, "SEGMENTS_PER_BLOCK", 2)
    assert_rows_equal(segmentation.segment_separation(spark, messy_dir), expected)


def create_skewed_df(spark):
    """Return a skewed DataFrame in which member 0 accounts for a third of the rows."""
    member_no = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000 + 1)
    return spark.range(150_000, numPartitions=8).withColumn("member_no", member_no)


def test_approx_auc_uses_skew_join_for_hot_key(spark, sample_dir, tmp_path):
    (tmp_path / "members_raw.parquet").symlink_to(f"{sample_dir}/members_raw.parquet")
    create_skewed_df(spark).selectExpr(
        "id AS score_id",
        "member_no",
        "DATE '2024-01-01' AS run_date",
        "'v1' AS model_version",
        "rand(1) AS churn_probability",
        "'Loyal' AS segment",
    ).write.parquet(str(tmp_path / "score_log.parquet"))
    with settings(spark, SKEW_JOIN_CONF):
        result = evaluation.approx_auc(spark, str(tmp_path))
        result.collect()
        assert "skew=true" in get_physical_plan(result)


def test_conversion_join_spreads_hot_key_across_partitions(spark, tmp_path):
    timestamp_expr = "TIMESTAMP_NTZ '2024-05-01'"
    offers = spark.range(5_001).selectExpr(
        "id AS contact_id",
        "id AS member_no",
        "'' AS campaign",
        f"{timestamp_expr} AS sent_at",
        "0 AS is_control",
    )
    sales = (
        create_skewed_df(spark)
        .repartition(24)
        .selectExpr(
            "xxhash64(id) AS receipt_id",
            "member_no",
            f"{timestamp_expr} AS bought_at",
            "id AS amount_cents",
        )
    )
    with settings(spark, SKEW_JOIN_CONF | {"spark.sql.shuffle.partitions": "64"}):
        pairs = CampaignConversions(spark, str(tmp_path)).matches(offers, sales)
        actual = pairs.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(actual) == 150_000 and actual[actual.member_no == 0].task.nunique() > 8


def test_tier_join_handles_skew_without_buffering_receipts(
    spark, tmp_path, monkeypatch
):
    committed, commit = [], BatchTable.commit

    def commit_spy(table, df, batch_id):
        committed.append(df)
        commit(table, df, batch_id)

    monkeypatch.setattr(BatchTable, "commit", commit_spy)
    timestamp_cols = dict.fromkeys(
        ["bought_at", "received_at"], F.expr("TIMESTAMP_NTZ '2024-05-01'")
    )
    numeric_cols = dict.fromkeys(["receipt_id", "amount_cents"], F.col("id"))
    tiers = spark.range(5_001).selectExpr("id AS member_no", "'Gold' AS member_tier")
    job = DailyTierSpend(spark, str(tmp_path), tiers)
    with settings(spark, SKEW_JOIN_CONF):
        job.store(create_skewed_df(spark).withColumns(numeric_cols | timestamp_cols), 0)
        committed[-1].collect()
        plan = get_physical_plan(committed[-1])
    assert not re.search(r"\bSort\b|\nKeys .*member_no", plan)
    assert "skew=true" in plan
    assert_rows_equal(
        job.result().drop("purchase_date"),
        [("Gold", 150_000, 5_001, sum(range(150_000)))],
    )


def test_spend_response_avoids_join_explosion_on_hot_key(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        materialized = materialize(df)
        plans.append(get_physical_plan(df))
        return materialized

    monkeypatch.setattr(campaign_effects, "materialize", materialize_spy)
    timestamp_expr = "TIMESTAMP_NTZ '2024-05-01' + make_dt_interval(0, 0, 0, id / 10)"
    contacts = create_skewed_df(spark).selectExpr(
        "id AS contact_id",
        "member_no",
        "if(member_no = 0, 'vip', 'card') AS campaign",
        f"{timestamp_expr} AS sent_at",
        "0 AS is_control",
    )
    purchases = create_skewed_df(spark).selectExpr(
        "id AS receipt_id",
        "member_no",
        f"{timestamp_expr} AS bought_at",
        "100L AS amount_cents",
    )
    with settings(spark, SKEW_JOIN_CONF):
        vip_row = (
            campaign_effects.compute_spend_response(contacts, purchases)
            .where("campaign = 'vip'")
            .first()
        )
    # Joining these 50,000 contacts directly to 50,000 receipts would produce 2.5 billion rows.
    assert (vip_row.contacts, vip_row.visits_before, vip_row.visits_after) == (
        50_000,
        24_999.5,
        25_000.5,
    )
    assert any("skew=true" in plan for plan in plans)
