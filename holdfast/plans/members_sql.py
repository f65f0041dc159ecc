"""DuckDB SQL equivalents of the ``members`` plans."""

from holdfast.plans.inputs_sql import (
    FINITE_MEMBERS,
    RECEIPTS,
    visit_band_sql,
    tier_sql,
    z_score_sql,
)

BUILD_MEMBERS = f"""
WITH activity AS (
    SELECT member_no, count(*) AS visits, sum(cents) AS cents, max(purchase_date) AS last_date
    FROM ({RECEIPTS}) WHERE DATE '2025-01-01' - purchase_date BETWEEN 1 AND 365 GROUP BY ALL
), labels AS (
    SELECT member_no, (count(paid_date) = 0)::INT AS churned
    FROM renewal_bills WHERE year(due_date) = 2025 GROUP BY ALL
)
SELECT member_no, printf('M%06d', member_no) AS member_id, join_date, has_credit_card,
       {visit_band_sql("visits")} AS visit_frequency,
       (DATE '2025-01-01' - last_date)::INT AS recency_days, visits::INT AS frequency_annual,
       cents / 100 AS monetary_annual, round_even(cents / visits, 0) / 100 AS avg_transaction_value,
       {tier_sql("cents::BIGINT")} AS member_tier, churned
FROM member_accounts JOIN activity USING (member_no) LEFT JOIN labels USING (member_no)
"""

MONTHLY_MEMBER_SNAPSHOTS = f"""
WITH dates AS (
    SELECT (DATE '2025-01-01' + to_months(range::INT))::DATE AS as_of FROM range(13)
), activity AS (
    SELECT as_of, member_no, count(*) AS visits, sum(cents)::BIGINT AS cents,
           min(as_of - purchase_date)::INT AS recency_days
    FROM ({RECEIPTS}) JOIN member_accounts USING (member_no)
    JOIN dates ON as_of - purchase_date BETWEEN 1 AND 365
    GROUP BY ALL
)
SELECT as_of, member_no, recency_days, visits::INT AS frequency_annual,
       cents / 100 AS monetary_annual, {visit_band_sql("visits")} AS visit_frequency,
       {tier_sql("cents", "PARTITION BY as_of")} AS member_tier
FROM activity
"""

VALIDATE_MEMBERS = f"""
UNPIVOT (
    SELECT member_no,
        if(m.join_date IS NULL, 'missing', NULL) AS join_date,
        if(m.has_credit_card IS NULL, 'missing', NULL) AS has_credit_card,
        CASE WHEN m.visit_frequency IS NULL THEN 'missing'
             WHEN m.visit_frequency NOT IN ('low', 'medium', 'high') THEN 'unknown_value'
             WHEN m.visit_frequency <> {visit_band_sql("m.frequency_annual")} THEN 'band_mismatch'
        END AS visit_frequency,
        CASE WHEN m.recency_days IS NULL THEN 'missing'
             WHEN m.recency_days NOT BETWEEN 1 AND 365 THEN 'out_of_range' END AS recency_days,
        CASE WHEN m.frequency_annual IS NULL THEN 'missing'
             WHEN m.frequency_annual <= 0 THEN 'out_of_range' END AS frequency_annual,
        CASE WHEN m.monetary_annual IS NULL THEN 'missing'
             WHEN m.monetary_annual <= 0 THEN 'out_of_range' END AS monetary_annual,
        CASE WHEN m.avg_transaction_value IS NULL THEN 'missing'
             WHEN m.avg_transaction_value <= 0 THEN 'out_of_range' END AS avg_transaction_value,
        CASE WHEN m.member_tier IS NULL THEN 'missing'
             WHEN m.member_tier NOT IN ('Gold', 'Silver', 'Bronze') THEN 'unknown_value'
        END AS member_tier,
        if(m.churned IS NULL, 'missing', NULL) AS churned
    FROM ({FINITE_MEMBERS}) m
) ON COLUMNS(* EXCLUDE member_no) INTO NAME column_name VALUE problem
"""

RECONCILE_SNAPSHOT = """
WITH billed AS (
    SELECT member_no, (count(paid_date) = 0)::INT AS churned
    FROM renewal_bills WHERE year(due_date) = 2024 GROUP BY ALL
)
SELECT member_no, 'no_account' AS finding
FROM members_raw ANTI JOIN member_accounts USING (member_no)
UNION ALL SELECT member_no, 'left_out'
FROM member_accounts JOIN billed USING (member_no) ANTI JOIN members_raw USING (member_no)
WHERE year(join_date) < 2024
UNION ALL SELECT member_no, 'join_date_differs'
FROM members_raw m JOIN member_accounts a USING (member_no) WHERE m.join_date <> a.join_date
UNION ALL SELECT member_no, 'card_differs'
FROM members_raw m JOIN member_accounts a USING (member_no)
WHERE m.has_credit_card <> a.has_credit_card
UNION ALL SELECT member_no, 'label_differs'
FROM members_raw m JOIN billed b USING (member_no) WHERE m.churned <> b.churned
"""

MEMBER_PREVIEW = """
SELECT row_number() OVER (ORDER BY member_no)::INT AS row_no, *
FROM members_raw ORDER BY member_no LIMIT 5
"""

RETIER_MEMBERS = f"""
SELECT *, (old_tier <> new_tier)::INT AS changed FROM (
    SELECT member_no, member_tier AS old_tier, {tier_sql("monetary_annual")} AS new_tier
    FROM ({FINITE_MEMBERS}))
"""

SPEND_QUANTILES = """
SELECT dimension, category, count(*) AS members,
       quantile_cont(monetary_annual, 0.5) AS p50, quantile_cont(monetary_annual, 0.85) AS p85
FROM (
    SELECT 'all' AS dimension, 'all' AS category, monetary_annual FROM members_raw
    UNION ALL SELECT 'visit_frequency', visit_frequency, monetary_annual FROM members_raw
    UNION ALL SELECT 'member_tier', member_tier, monetary_annual FROM members_raw
) WHERE category IS NOT NULL AND isfinite(monetary_annual) GROUP BY ALL
"""

RULE_CHURN_SCORE = f"""
WITH standardized AS (
    SELECT *, {z_score_sql("monetary_annual")} AS z FROM ({FINITE_MEMBERS})
), clipped AS (
    SELECT *, CASE WHEN z < -2 THEN -2 WHEN z > 2 THEN 2 ELSE z END AS spend_z FROM standardized
), summed AS (
    SELECT *, 0.50e0 - 0.30e0 * has_credit_card + 0.35e0 * (visit_frequency = 'low')::INT
              - 0.32e0 * (visit_frequency = 'high')::INT - 0.10e0 * spend_z AS score
    FROM clipped
)
SELECT member_no, spend_z,
       CASE WHEN score < 0.02 THEN 0.02 WHEN score > 0.98 THEN 0.98 ELSE score END AS rule_score
FROM summed
"""
