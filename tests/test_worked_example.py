"""Check scores and reports for twelve members against hand-calculated values.

The data includes ties in every RFM metric, a spend equal to the median, and equal probabilities
with opposite labels. With twelve rows, ``ntile(5)`` would produce different quintiles.
"""

from datetime import date

import pytest

from holdfast.plans import (
    campaigns,
    dashboard,
    evaluation,
    insights,
    members,
    segmentation,
)
from tests import made_up
from tests.support import assert_rows_equal

COLUMNS = (
    "has_credit_card",
    "visit_frequency",
    "recency_days",
    "frequency_annual",
    "monetary_annual",
    "member_tier",
    "churned",
)
MEMBERS_AND_PROBABILITIES = [
    (1, "high", 1, 51, 4000.0, "Gold", 0, 0.05),
    (0, "high", 15, 20, 2500.0, "Silver", 0, 0.2),
    (1, "high", 29, 20, 900.0, "Bronze", 0, 0.1),
    (0, "medium", 29, 19, 3200.0, "Gold", 1, 0.555),
    (1, "medium", 45, 10, 1500.0, "Silver", 0, 0.3),
    (0, "medium", 60, 10, 1100.0, "Bronze", 1, 0.455),
    (1, "medium", 89, 6, 1100.0, "Bronze", 0, 0.455),
    (0, "low", 60, 5, 1800.0, "Silver", 1, 0.8),
    (1, "low", 120, 3, 700.0, "Bronze", 0, 0.605),
    (0, "low", 200, 3, 450.0, "Bronze", 1, 0.85),
    (1, "low", 300, 3, 300.0, "Bronze", 1, 0.605),
    (0, "low", 364, 1, 150.0, "Bronze", 1, 0.9),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    member_rows, score_rows = [], []
    for member_no, (*values, probability) in enumerate(
        MEMBERS_AND_PROBABILITIES, start=1
    ):
        member_rows.append(
            made_up.member(member_no, **dict(zip(COLUMNS, values, strict=True)))
        )
        segment = "Loyal" if member_no in (2, 3, 4) else None
        score_rows.append(
            (member_no, member_no, date(2024, 1, 1), "v1", probability, segment)
        )
    data_dir = tmp_path_factory.mktemp("example")
    return made_up.write_tables(
        data_dir, members_raw=member_rows[::-1], score_log=score_rows
    )


def test_rfm_scores(spark, example):
    scores = segmentation.rfm_score(spark, example).orderBy("member_no").toPandas()
    assert scores.r.tolist() == [5, 5, 5, 5, 4, 3, 2, 3, 2, 1, 1, 1]
    assert scores.f.tolist() == [5, 5, 5, 4, 3, 4, 3, 2, 1, 1, 2, 1]
    assert scores.m.tolist() == [5, 5, 2, 5, 4, 3, 3, 4, 2, 1, 1, 1]


def test_percentiles_and_tiers(spark, example):
    overall_df = members.spend_quantiles(spark, example).where("dimension = 'all'")
    assert_rows_equal(overall_df, [("all", "all", 12, 1100.0, 2745.0)])
    assert {
        row.changed for row in members.retier_members(spark, example).collect()
    } == {0}


def test_overview(spark, example):
    values = [
        row.value for row in sorted(dashboard.dash_overview(spark, example).collect())
    ]
    assert values == ["12", "6", "50.0%", "6", "1,475", "83%"]


def test_revenue_at_risk_uses_displayed_churn_rate(spark, example):
    segments_df = dashboard.dash_segments(spark, example)
    assert_rows_equal(
        segments_df.select("member_count", "churn_rate", "revenue_at_risk"),
        [(3, 0.33, 64.0)],
    )


def test_churn_rates_follow_display_order(spark, example):
    driver_rows = sorted(dashboard.dash_churn_drivers(spark, example).collect())
    assert [(row.category, row.churn_rate) for row in driver_rows] == [
        ("No Credit Card", 0.833),
        ("Has Credit Card", 0.167),
        ("high", 0.0),
        ("low", 0.8),
        ("medium", 0.5),
        ("Bronze", 0.571),
        ("Gold", 0.5),
        ("Silver", 0.333),
    ]


def test_lifts_are_ratios(spark, example):
    lifts_df = insights.retention_lifts(spark, example).select("comparison", "lift")
    assert_rows_equal(lifts_df, [("card", 4.0), ("visit", 4.0)])


def test_campaign_audiences_and_revenue_impact(spark, example):
    audiences = {"card": [4, 8], "engagement": [8, 9, 10, 11, 12], "vip": [4]}
    assert_rows_equal(
        campaigns.campaign_audiences(spark, example).select("campaign", "member_no"),
        [
            (campaign, member_no)
            for campaign, audience in audiences.items()
            for member_no in audience
        ],
    )
    impact_df = dashboard.dash_recommendations(spark, example).select(
        "priority", "est_revenue_impact"
    )
    assert_rows_equal(impact_df, [(1, 39.0), (2, 65.0), (3, 26.0)])
    assert_rows_equal(campaigns.revenue_recovery(spark, example), [(2, 130.0, 130.0)])


def test_model_report(spark, example):
    report = {
        row[:2]: row.value for row in evaluation.model_report(spark, example).collect()
    }
    assert report["model", "threshold"] == 0.31
    assert report["model", "accuracy"] == pytest.approx(10 / 12)
    assert report["model", "roc_auc"] == pytest.approx(33 / 36)
    assert (report["class_1", "precision"], report["class_1", "recall"]) == (0.75, 1)
    assert report["macro_avg", "f1"] == pytest.approx((0.8 + 6 / 7) / 2)
