"""Tests for jobs on a synthetic six-member dataset with hand-computed expected results.

The inputs cover boundary conditions: receipts 0, 1, 365 and 366 days old, half cents, a score
on a due date, a probability of exactly 0.5, offers 90 and 91 days old, ties and duplicates.
"""

import math
from datetime import date, datetime

import pytest

from holdfast.catalog import JOBS
from tests import made_up
from tests.support import assert_rows_equal

JOINED = date(2021, 3, 4)
JOINED_LATER = date(2023, 3, 4)
JAN, MAR = date(2024, 1, 1), date(2024, 3, 1)
DUE_2024 = date(2024, 3, 4)
DUE_2025 = date(2025, 3, 4)
RECEIVED_AT = datetime(2025, 1, 1, 12)

# Fields: credit card flag, frequency band, recency, visits, spend, average transaction value,
# tier, churned. Spend is 200 +/- 100.
MEMBERS = {
    1: (0, "low", 300, 1, 100.0, 100.0, "Bronze", 1),
    2: (1, "low", 200, 4, 100.0, 25.0, "Bronze", 0),
    3: (0, "low", 200, 4, 100.0, 25.0, "Bronze", 0),
    4: (0, "medium", 30, 9, 300.0, 30.0, "Gold", 1),
    5: (1, "medium", 20, 19, 300.0, 15.0, "Gold", 0),
    6: (1, "high", 0, 19, 300.0, 15.0, "Silver", 0),
}
INPUT_TABLES = {
    "members_raw": [
        (member_no, f"M00000{member_no}", JOINED, *values)
        for member_no, values in MEMBERS.items()
    ],
    "member_accounts": [
        (1, JOINED, 0, 1),
        (2, JOINED, 1, 1),
        (3, JOINED, 1, 9),
        (4, JOINED_LATER, 0, 2),
        (5, JOINED, 1, 2),
        (7, JOINED, 0, 1),
    ],
    "stores": [(1, "Quay", "North"), (2, "Quay", "North")],
    "starting_centres": [
        (7, 250.0, 2.0, 100.0),
        (9, 20.0, 15.0, 300.0),
        (3, 20.0, 15.0, 300.0),
    ],
    "score_log": [
        (1, 1, MAR, "v1", 0.9, "At Risk"),
        (2, 2, MAR, "v1", 0.1, "Loyal"),
        (3, 2, MAR, "v1", 0.6, "At Risk"),
        (4, 3, MAR, "v1", 0.5, "At Risk"),
        *[(5, 4, MAR, "v1", 0.6, "Loyal")] * 2,
        (6, 5, MAR, "v1", 0.2, "Loyal"),
        (7, 6, MAR, "v1", math.nan, None),
        (11, 1, JAN, "v1", 0.6, "At Risk"),
        *[
            (10 + member_no, member_no, JAN, "v1", 0.2, "Loyal")
            for member_no in (2, 4, 5, 6)
        ],
    ],
    "renewal_bills": [
        (1, 1, DUE_2024, None),
        (2, 1, DUE_2025, DUE_2025),
        (3, 2, DUE_2024, None),
        (4, 2, DUE_2024, DUE_2024),
        (5, 2, DUE_2025, None),
        (6, 4, MAR, None),
        (7, 7, DUE_2024, DUE_2024),
    ],
    "purchases": [
        (1, 1, 1, datetime(2024, 1, 1, 23, 59), 1000, RECEIVED_AT),
        (2, 1, 1, datetime(2024, 1, 2), 2001, RECEIVED_AT),
        (3, 1, 1, datetime(2024, 12, 31, 12), -1000, RECEIVED_AT),
        (4, 1, 1, datetime(2025, 1, 1), 700, RECEIVED_AT),
        *[(5, 2, 1, datetime(2024, 2, 1), 3000, RECEIVED_AT)] * 2,
        (6, 2, 1, datetime(2024, 2, 15), 3, RECEIVED_AT),
        (7, 4, 9, datetime(2024, 2, 1), None, RECEIVED_AT),
        (8, None, 1, datetime(2024, 2, 1), 500, RECEIVED_AT),
        (9, 6, None, None, 100, RECEIVED_AT),
    ],
    "campaign_contacts": [
        (1, 4, "card", datetime(2024, 9, 2), 1),
        (2, 1, "engagement", datetime(2024, 9, 1, 12), 0),
        *[(3, 2, "engagement", datetime(2024, 2, 1), 0)] * 2,
        (4, 1, "engagement", datetime(2024, 1, 15), 1),
    ],
    "campaign_costs": [
        (1, "engagement", MAR, 200),
        (2, "engagement", MAR, 100),
        (3, "card", date(2024, 12, 1), 50),
        (4, "card", date(2024, 12, 2), 999),
        (5, "vip", JAN, 200),
    ],
    "member_csv_lines": [
        (1, "a.csv", JAN, made_up.CSV_HEADER),
        (2, "a.csv", JAN, made_up.VALID_LINE),
        (3, "a.csv", JAN, made_up.VALID_LINE + "\r"),
        (4, "a.csv", JAN, "corrupted on purpose"),
        (5, "b.csv", JAN, made_up.VALID_LINE),
    ],
}

# Filter long outputs down to the boundary rows where the values change.
RESULT_FILTERS = {
    "monthly_member_snapshots": "as_of IN ('2025-02-01', '2026-01-01')",
    "segment_forecast": "step <= 2",
    "threshold_revenue_scenarios": "threshold_pct IN (50, 51, 61) AND campaign != 'vip'",
    "churn_driver_combinations": "by_visit = 0 AND by_tier = 0",
    "spend_concentration": "top_pct >= 15 AND spend_year = 2024",
    "membership_roll_forward": "month(report_month) IN (3, 4)",
    "stream_daily_tier_spend": "purchase_date IN ('2024-02-01', '2024-12-31')",
}
EXPECTED_ROWS = {
    "build_members": [
        (1, "M000001", JOINED, 0, "low", 1, 2, 10.01, 5.0, "Bronze", 0),
        (2, "M000002", JOINED, 1, "low", 321, 2, 30.03, 15.02, "Gold", 1),
        (4, "M000004", JOINED_LATER, 0, "low", 335, 1, 0.0, 0.0, "Bronze", None),
    ],
    "monthly_member_snapshots": [
        (date(2025, 2, 1), 1, 31, 2, -3.0, "low", "Bronze"),
        (date(2025, 2, 1), 2, 352, 1, 0.03, "low", "Gold"),
        (date(2026, 1, 1), 1, 365, 1, 7.0, "low", "Bronze"),
    ],
    "validate_members": [
        (6, "recency_days", "out_of_range"),
        (6, "visit_frequency", "band_mismatch"),
    ],
    "reconcile_snapshot": [
        (3, "card_differs"),
        (4, "join_date_differs"),
        (6, "no_account"),
        (7, "left_out"),
    ],
    "rule_churn_score": [
        (1, -1.0, 0.95),
        (2, -1.0, 0.65),
        (3, -1.0, 0.95),
        (4, 1.0, 0.4),
        (5, 1.0, 0.1),
        (6, 1.0, 0.02),
    ],
    "feature_matrix": [
        (1, 0, 1, 300, 1, 100.0, 100.0, 1, 1, 1, 3, 1, 50.0, 0, 1),
        (2, 1, 1, 200, 4, 100.0, 25.0, 3, 1, 1, 5, 3, 20.0, 0, 0),
        (3, 0, 1, 200, 4, 100.0, 25.0, 3, 2, 2, 7, 6, 20.0, 0, 0),
        (4, 0, 2, 30, 9, 300.0, 30.0, 4, 3, 3, 10, 12, 30.0, 1, 1),
        (5, 1, 2, 20, 19, 300.0, 15.0, 5, 4, 4, 13, 20, 15.0, 1, 0),
        (6, 1, 0, 0, 19, 300.0, 15.0, 5, 5, 5, 15, 25, 15.0, 0, 0),
    ],
    "purchase_load_audit": [(RECEIVED_AT.date(), 10, 9, 6, 1, 1, 1, 1, 1, 1)],
    "rfm_cell_churn": [
        (1, 1, 1, 1, 1.0, 100.0, 100.0),
        (3, 1, 1, 1, 0.0, 100.0, 0.0),
        (3, 2, 2, 1, 0.0, 100.0, 0.0),
        (4, 3, 3, 1, 1.0, 300.0, 300.0),
        (5, 4, 4, 1, 0.0, 300.0, 0.0),
        (5, 5, 5, 1, 0.0, 300.0, 0.0),
    ],
    "assign_segments": [
        (1, 7, 3, 1, "Hibernating"),
        (2, 7, 5, 1, "Hibernating"),
        (3, 7, 7, 1, "Hibernating"),
        (4, 3, 10, 2, "At Risk"),
        (5, 3, 13, 2, "At Risk"),
        (6, 3, 15, 2, "At Risk"),
    ],
    "cluster_rank": [(7, 3, 5.0, 1, "Hibernating"), (3, 3, 38 / 3, 2, "At Risk")],
    "segment_history": [
        (1, JAN, None, "At Risk", 2),
        (2, JAN, MAR, "Loyal", 1),
        (2, MAR, None, "At Risk", 1),
        (3, MAR, None, "At Risk", 1),
        (4, JAN, None, "Loyal", 2),
        (5, JAN, None, "Loyal", 2),
        (6, JAN, None, "Loyal", 1),
    ],
    "segment_migration": [
        (JAN, MAR, "At Risk", "At Risk", 1, 1.0),
        (JAN, MAR, "Loyal", "At Risk", 1, 0.25),
        (JAN, MAR, "Loyal", "Loyal", 2, 0.5),
        (JAN, MAR, "Loyal", "Unscored", 1, 0.25),
        (JAN, MAR, "Unscored", "At Risk", 1, 1.0),
    ],
    "segment_forecast": [
        (0, "At Risk", 3.0),
        (0, "Loyal", 2.0),
        (1, "At Risk", 11 / 3),
        (1, "Loyal", 4 / 3),
        (2, "At Risk", 37 / 9),
        (2, "Loyal", 8 / 9),
    ],
    "class_metrics_by_tier": [
        ("Bronze", 0, 2, 1, 1.0, 0.5, 2 / 3, 2 / 3),
        ("Bronze", 1, 1, 2, 0.5, 1.0, 2 / 3, 2 / 3),
        ("Gold", 0, 1, 1, 1.0, 1.0, 1.0, 1.0),
        ("Gold", 1, 1, 1, 1.0, 1.0, 1.0, 1.0),
    ],
    "score_curves": [
        (0.9, 1, 0, 1.0, 0.5, 0.0),
        (0.6, 2, 1, 2 / 3, 1.0, 1 / 3),
        (0.5, 2, 2, 0.5, 1.0, 2 / 3),
        (0.2, 2, 3, 0.4, 1.0, 1.0),
    ],
    "gains_by_decile": [
        (1, 1, 1, 0.9, 1.0, 2.5, 0.5),
        (3, 1, 0, 0.6, 0.0, 0.0, 0.5),
        (5, 1, 1, 0.6, 1.0, 2.5, 1.0),
        (7, 1, 0, 0.5, 0.0, 0.0, 1.0),
        (9, 1, 0, 0.2, 0.0, 0.0, 1.0),
    ],
    "score_calibration": [
        (2, 1, 0.2, 0.0, 0.04),
        (5, 1, 0.5, 0.0, 0.25),
        (6, 2, 0.6, 0.5, 0.26),
        (9, 1, 0.9, 1.0, 0.01),
    ],
    "scorecard_vs_model": [
        ("model", 5, 3, 0.8, 5.5 / 6, 0.164, 2),
        ("rule", 5, 3, 0.4, 3.5 / 6, 0.3395, 0),
    ],
    "renewal_backtest": [
        (MAR, 4, 3, 2, 2, 1, 1 / 3),
        (date(2025, 3, 1), 2, 2, 1, 2, 1, 0.5),
    ],
    "score_drift": [
        (JAN, 5, 0.2, 0.0, 0.0),
        (MAR, 5, 0.6, 0.5 * math.log(3) + 0.1 * math.log(5 / 3), 0.6),
    ],
    "audience_overlap": [(0, 1, 0, 2, 26.0, 26.0), (1, 0, 1, 1, 45.5, 26.0)],
    "threshold_revenue_scenarios": [
        ("card", 50, 1, 20.0),
        ("card", 51, 1, 20.0),
        ("card", 61, 0, 0.0),
        ("engagement", 50, 3, 39.0),
        ("engagement", 51, 2, 26.0),
        ("engagement", 61, 1, 13.0),
    ],
    "next_campaign_per_member": [
        (1, "engagement", 1, 0.9),
        (2, "engagement", 1, 0.6),
        (4, "vip", 1, 0.6),
    ],
    "store_outreach_list": [
        (1, 1, "Quay", 1, "M000001", 90.0),
        (1, 2, "Quay", 2, "M000002", 60.0),
        (2, 1, "Quay", 4, "M000004", 180.0),
    ],
    "revenue_at_risk_by_store": [
        ("store", "North", 1, 2, 2, 97.5, 0.0),
        ("store", "North", 2, 2, 1, 52.0, 65.0),
        ("store", None, None, 2, 0, 32.5, 0.0),
        ("region", "North", None, 4, 3, 149.5, 65.0),
        ("region", None, None, 2, 0, 32.5, 0.0),
        ("total", None, None, 6, 3, 182.0, 65.0),
    ],
    "campaign_win_back": [("engagement", 1, 1, 0.0, 1.0, 1.0, 65.0)],
    "measured_campaign_impact": [
        ("card", 1, 0, None, 20.0, None),
        ("engagement", 2, 1, 1.0, 26.0, 130.0),
        ("vip", 1, 0, None, 26.0, None),
    ],
    "campaign_budget_plan": [
        (4, "card", 1, 0.6, 11.7, 50, 23.4, 50),
        (1, "engagement", 2, 0.9, 11.7, 100, 11.7, 150),
    ],
    "campaign_roi": [
        ("card", 0, 0, 0, None, None, None),
        ("engagement", 2, 1, 100, 65.0, 64.0, 64.0),
    ],
    "adjusted_card_lift": [(2, 5, 1.0, 0.3, 7 / 3, 2.0)],
    "churn_driver_combinations": [
        (0, 0, 0, None, None, None, 6, 6, 1 / 3, 200.0),
        (1, 0, 0, 0, None, None, 3, 3, 2 / 3, 500 / 3),
        (1, 0, 0, 1, None, None, 3, 3, 0.0, 700 / 3),
    ],
    "profile_at_renewal": [
        (1, DUE_2024, 62, 2, 2, 30.01, 1),
        (1, DUE_2025, 62, 2, 2, -3.0, 0),
        (2, DUE_2024, 18, 2, 2, 30.03, 0),
        (2, DUE_2025, None, 0, 0, 0.0, 1),
        (4, MAR, 29, 1, 1, 0.0, 1),
        (7, DUE_2024, None, 0, 0, 0.0, 0),
    ],
    "renewal_survival": [
        (0, 1, 1, 1, 0.0, 0.0),
        (0, 3, 2, 1, 0.5, 0.0),
        (0, 4, 1, 0, 1.0, 0.0),
        (1, 3, 1, 0, 1.0, 1.0),
        (1, 4, 1, 1, 0.0, 0.0),
    ],
    "membership_roll_forward": [
        (MAR, 6, 0, 2, 0, 4, 1 / 3),
        (date(2024, 4, 1), 4, 0, 0, 0, 4, 0.0),
        (date(2025, 3, 1), 4, 0, 1, 1, 4, 0.25),
    ],
    "spend_concentration": [
        (2024, 15, 1, 3003, 3003, 3003 / 5004),
        (2024, 50, 2, 5004, 2001, 1.0),
        (2024, 100, 3, 5004, 0, 1.0),
    ],
    "tier_migration": [
        ("Bronze", "Bronze", 1, 2001, 700),
        ("Bronze", "Inactive", 1, 0, 0),
        ("Gold", "Inactive", 1, 3003, 0),
        ("Inactive", "Inactive", 3, 0, 0),
    ],
    "cohort_activity": [
        (date(2021, 3, 1), 34, 5, 1, 0.2, 3001),
        (date(2021, 3, 1), 35, 5, 1, 0.2, 3003),
        (date(2021, 3, 1), 45, 5, 1, 0.2, -1000),
        (date(2021, 3, 1), 46, 5, 1, 0.2, 700),
        (date(2023, 3, 1), 11, 1, 1, 1.0, 0),
    ],
    "stream_member_profile": [(1, 365, 1, 7.0, "low")],
    "stream_daily_tier_spend": [
        (date(2024, 2, 1), "Bronze", 1, 1, 3000),
        (date(2024, 2, 1), "Gold", 1, 1, 0),
        (date(2024, 2, 1), "Unknown", 1, 0, 500),
        (date(2024, 12, 31), "Bronze", 1, 1, -1000),
    ],
    "stream_campaign_conversions": [(3, 5, 2, "engagement", 0, 3000, 0)],
    "stream_segment_dashboard": [("At Risk", 3, 2, 0, 0.0), ("Loyal", 2, 1, 1, 65.0)],
    "stream_csv_intake": [("a.csv", 4, 2, 1, 1, 1), ("b.csv", 1, 1, 0, 0, 1)],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("shop"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, shop_dir, name):
    assert_rows_equal(
        JOBS[name](spark, shop_dir).filter(RESULT_FILTERS.get(name, "true")),
        EXPECTED_ROWS[name],
    )


def test_feature_drift_covers_all_model_inputs(spark, shop_dir):
    drift = JOBS["feature_drift"](spark, shop_dir)
    psi_by_column = dict(drift.select("column_name", "stability_index").collect())
    numeric_cols = {"recency_days", "frequency_annual", "monetary_annual"}
    categorical_cols = {"has_credit_card", "visit_frequency", "member_tier"}
    assert psi_by_column.keys() == numeric_cols | categorical_cols | {
        "avg_transaction_value",
        "spend_per_visit",
    }
    # Both derived features have baseline bin counts of 2, 2, 1 and 1; the three members in the
    # later snapshot fall in the lowest bins.
    baseline_shares = [2.5 / 8, 2.5 / 8, 1.5 / 8, 1.5 / 8]
    current_shares = {
        "avg_transaction_value": [0.5, 0.3, 0.1, 0.1],
        "spend_per_visit": [0.7, 0.1, 0.1, 0.1],
    }
    for name, shares in current_shares.items():
        terms = [
            (curr - base) * math.log(curr / base)
            for base, curr in zip(baseline_shares, shares)
        ]
        assert psi_by_column[name] == pytest.approx(sum(terms))
