"""Test that sketch and bootstrap estimates stay within their documented error bounds."""

import math

import numpy as np
import pytest

from holdfast.operators import evaluation, monitoring, rfm, spending
from holdfast.plans import insights, segmentation
from holdfast.plans.evaluation import approx_auc
from holdfast.plans.inputs_sql import VALID_RFM_MEMBERS
from holdfast.plans.intake_sql import INCREMENTAL_MEMBER_ACTIVITY
from holdfast.schemas import RFM_COLUMNS
from tests.support import assert_rows_equal, run_duckdb_query, compute_pairwise_auc


def assert_levels_are_near_quintiles(scored):
    n = len(scored)
    for level, column in zip(
        (6 - scored.r, scored.f, scored.m), RFM_COLUMNS, strict=True
    ):
        rank, tolerance = scored[column].rank(method="min"), n / 200 + 2
        low, high = (
            np.ceil(5 * (rank + offset - 1) / (n - 1)).clip(1, 5)
            for offset in (-tolerance, tolerance)
        )
        assert level.between(low, high).all()
        assert (level.groupby(scored[column]).nunique() == 1).all()
        assert level.groupby(scored[column]).first().is_monotonic_increasing
    assert (scored.rfm_score == scored.r + scored.f + scored.m).all()


def test_approximate_rfm_scores(spark, any_dir):
    members = run_duckdb_query(VALID_RFM_MEMBERS, any_dir).df()
    scores = segmentation.approx_rfm_score(spark, any_dir).toPandas()
    assert sorted(scores.member_no) == sorted(members.member_no)
    assert_levels_are_near_quintiles(scores.merge(members))


def test_approximate_rfm_scores_with_compressed_sketch(spark):
    members = spark.range(200_000).selectExpr(
        "int(id % 365) AS recency_days",
        "int(id % 3) AS frequency_annual",
        "randn(1) AS monetary_annual",
    )
    scored = rfm.with_rfm_scores(members, rfm.compute_approx_edges(members))
    assert_levels_are_near_quintiles(scored.toPandas())


def test_approximate_monthly_spend_percentiles(spark, any_dir):
    spend_by_month = {}
    for _, month, _, cents, _ in run_duckdb_query(
        INCREMENTAL_MEMBER_ACTIVITY, any_dir
    ).fetchall():
        spend_by_month.setdefault(month, []).append(cents)
    percentiles = insights.approx_spend_cuts(spark, any_dir).collect()
    assert len(percentiles) == 6 * len(spend_by_month)
    for month, pct, n, estimate in percentiles:
        ranks = np.flatnonzero(np.sort(spend_by_month[month]) == estimate) + 1
        assert n == len(spend_by_month[month])
        assert np.abs(ranks - n * pct / 100).min() <= n / 1000 + 1


def test_approximate_distinct_shoppers_per_store(spark, any_dir):
    exact_sql = """
    WITH visits AS (
        SELECT store_no, member_no, date_trunc('month', bought_at)::DATE AS month FROM purchases
        WHERE COLUMNS('store_no|member_no|bought_at') IS NOT NULL)
    SELECT m.store_no, m.month, count(DISTINCT member_no) FILTER (v.month = m.month),
           count(DISTINCT member_no)
    FROM (SELECT DISTINCT store_no, month FROM visits) m
    JOIN visits v USING (store_no) WHERE datediff('month', v.month, m.month) BETWEEN 0 AND 11
    GROUP BY ALL ORDER BY ALL
    """
    expected = run_duckdb_query(exact_sql, any_dir).fetchall()
    actual = sorted(insights.approx_active_members(spark, any_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    estimates, counts = (
        np.array([row[2:] for row in rows]) for rows in (actual, expected)
    )
    assert (np.abs(estimates - counts) <= 0.05 * counts + 2).all()


def test_approximate_distinct_shoppers_with_dense_sketches(spark):
    purchases = spark.range(1_400_000).selectExpr(
        "1 AS store_no",
        "id AS member_no",
        "add_months(DATE '2024-01-15', id % 14) AS bought_at",
    )
    for month_index, row in enumerate(
        sorted(spending.estimate_distinct_shoppers(purchases).collect())
    ):
        assert row.active_month == pytest.approx(100_000, rel=0.05)
        assert row.active_year == pytest.approx(
            100_000 * min(month_index + 1, 12), rel=0.05
        )


def test_auc_per_model_version(spark, any_dir):
    labelled_scores_sql = """SELECT DISTINCT score_log.*, churned
                FROM score_log JOIN members_raw USING (member_no)
                WHERE isfinite(churn_probability) AND churned IS NOT NULL"""
    scores_by_version = dict(
        list(
            run_duckdb_query(labelled_scores_sql, any_dir).df().groupby("model_version")
        )
    )
    actual = approx_auc(spark, any_dir).collect()
    assert {row.model_version for row in actual} == set(scores_by_version)
    for version, score_count, churner_score_count, roc_auc in actual:
        scores = scores_by_version[version]
        assert (score_count, churner_score_count) == (len(scores), scores.churned.sum())
        assert roc_auc == pytest.approx(compute_pairwise_auc(scores), abs=0.002)


def test_sketched_auc_on_distributions_unsuited_to_fixed_bins(spark):
    scored = spark.range(120_000).selectExpr(
        "int(id % 7 = 0) AS churned", "rand(1) AS noise"
    )
    scored = scored.selectExpr(
        "churned",
        """stack(4, 'narrow', 0.5 + (noise + churned / 3) * 1e-9,
                 'tied', round(noise + churned / 4), 'constant', 0.5D,
                 'one class', if(churned = 1, noise, NULL)
           ) AS (shape, churn_probability)""",
    )
    exact, estimated = (
        dict(auc_fn(scored, ["shape"]).select("shape", "roc_auc").collect())
        for auc_fn in (evaluation.score_quality, monitoring.sketched_auc)
    )
    assert estimated.pop("one class") is exact.pop("one class") is None
    assert estimated == pytest.approx(exact, abs=0.002)


def test_lift_intervals_match_member_level_bootstrap(spark, sample_dir):
    members = run_duckdb_query(
        "SELECT * FROM members_raw WHERE churned NOTNULL", sample_dir
    ).df()
    has_card = members.has_credit_card.fillna(-1).to_numpy()
    frequency = members.visit_frequency.to_numpy()
    masks = {
        "card": (has_card == 1, has_card == 0),
        "visit": (frequency == "high", frequency == "low"),
    }
    retained = (members.churned == 0).to_numpy(bool)
    resample_indices = np.random.default_rng(0).integers(
        len(members), size=(4_000, len(members))
    )

    actual = insights.lift_intervals(spark, sample_dir).collect()
    assert actual == insights.lift_intervals(spark, sample_dir).collect()
    for comparison, lift, low, high in actual:
        group, baseline = masks[comparison]
        rates = [
            retained[resample_indices].mean(axis=1, where=mask[resample_indices])
            for mask in (group, baseline)
        ]
        bounds = np.percentile(rates[0] / rates[1] - 1, [2.5, 97.5])
        assert math.isclose(
            lift, retained[group].mean() / retained[baseline].mean() - 1
        )
        assert [low, high] == pytest.approx(bounds, abs=0.05 * (bounds[1] - bounds[0]))


def test_lift_intervals_are_null_without_members(spark, empty_dir):
    expected = [(name, None, None, None) for name in ("card", "visit")]
    assert_rows_equal(insights.lift_intervals(spark, empty_dir), expected)
