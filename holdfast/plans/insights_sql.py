"""DuckDB SQL equivalents of the ``insights`` plans that produce exact results."""

from holdfast.plans.inputs_sql import (
    FINITE_MEMBERS,
    RECEIPTS,
    RENEWALS,
    count_if_sql,
    tier_sql,
)

RETENTION_LIFTS = """
SELECT *, (1 - group_churn) / nullif(1 - base_churn, 0) - 1 AS lift FROM (
    SELECT 'card' AS comparison, avg(churned) FILTER (has_credit_card = 1) AS group_churn,
           avg(churned) FILTER (has_credit_card = 0) AS base_churn
    FROM members_raw
    UNION ALL
    SELECT 'visit', coalesce(avg(churned) FILTER (visit_frequency = 'high'), 0),
           coalesce(avg(churned) FILTER (visit_frequency = 'low'), 1)
    FROM members_raw)
"""

ADJUSTED_CARD_LIFT = """
WITH compared AS (
    SELECT *, avg(1 - churned) FILTER (has_credit_card = 1) OVER stratum AS holders,
           avg(1 - churned) FILTER (has_credit_card = 0) OVER stratum AS others
    FROM members_raw
    WHERE COLUMNS('has_credit_card|visit_frequency|member_tier|churned') IS NOT NULL
    WINDOW stratum AS (PARTITION BY visit_frequency, member_tier)
    QUALIFY holders IS NOT NULL AND others IS NOT NULL
)
SELECT count(DISTINCT (visit_frequency, member_tier)) AS strata, count(*) AS members,
       avg(holders) AS holder_retention, avg(others) AS other_retention,
       holder_retention / nullif(other_retention, 0) - 1 AS adjusted_lift,
       avg(1 - churned) FILTER (has_credit_card = 1)
           / nullif(avg(1 - churned) FILTER (has_credit_card = 0), 0) - 1 AS raw_lift
FROM compared
"""

CHURN_DRIVER_COMBINATIONS = f"""
SELECT (1 - grouping(has_credit_card))::INT AS by_card,
       (1 - grouping(visit_frequency))::INT AS by_visit,
       (1 - grouping(member_tier))::INT AS by_tier,
       has_credit_card, visit_frequency, member_tier, count(*) AS members,
       count(churned) AS labelled, avg(churned) AS churn_rate, avg(monetary_annual) AS avg_monetary
FROM ({FINITE_MEMBERS})
GROUP BY CUBE (has_credit_card, visit_frequency, member_tier) HAVING count(*) > 0
"""

PROFILE_AT_RENEWAL = f"""
SELECT n.member_no, due_date, min(due_date - purchase_date)::INT AS recency_days,
       count(receipt_id)::INT AS frequency_annual,
       {count_if_sql("due_date - purchase_date <= 90")}::INT AS visits_last_90,
       coalesce(sum(cents), 0) / 100 AS monetary_annual, churned
FROM ({RENEWALS}) n
LEFT JOIN ({RECEIPTS}) r ON r.member_no = n.member_no AND due_date - purchase_date BETWEEN 1 AND 365
GROUP BY ALL
"""

RENEWAL_SURVIVAL = f"""
SELECT *, product(renewal_rate) OVER (PARTITION BY has_credit_card ORDER BY membership_year)
              AS survival
FROM (
    SELECT has_credit_card, (year(due_date) - year(join_date))::INT AS membership_year,
           count(*) AS renewals, sum(churned)::BIGINT AS lost, 1 - avg(churned) AS renewal_rate
    FROM ({RENEWALS}) JOIN member_accounts USING (member_no)
    WHERE has_credit_card IS NOT NULL AND year(due_date) > year(join_date) GROUP BY ALL)
"""

SPEND_CONCENTRATION = f"""
WITH spends AS (
    SELECT year(purchase_date)::INT AS spend_year, member_no, sum(cents) AS cents
    FROM ({RECEIPTS}) WHERE member_no IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY spend_year ORDER BY cents DESC) AS place,
           count(*) OVER (PARTITION BY spend_year) AS n,
           sum(cents) OVER (PARTITION BY spend_year) AS year_cents
    FROM spends
)
SELECT spend_year, top_pct, count(*) AS members, sum(cents)::BIGINT AS spend_cents,
       min(cents)::BIGINT AS min_spend_cents, sum(cents) / nullif(max(year_cents), 0) AS spend_share
FROM (SELECT *, unnest([1, 5, 15, 50, 100]) AS top_pct FROM ranked)
WHERE place <= ceil(n * top_pct / 100) GROUP BY ALL
"""

TIER_MIGRATION = f"""
WITH spends AS (
    SELECT member_no, (sum(cents) FILTER (year(purchase_date) = 2024))::BIGINT AS earlier,
           (sum(cents) FILTER (year(purchase_date) = 2025))::BIGINT AS later
    FROM member_accounts LEFT JOIN ({RECEIPTS}) USING (member_no) GROUP BY ALL
), tiers AS (
    SELECT *, coalesce({tier_sql("earlier")}, 'Inactive') AS from_tier,
           coalesce({tier_sql("later")}, 'Inactive') AS to_tier
    FROM spends
)
SELECT from_tier, to_tier, count(*) AS members, coalesce(sum(earlier), 0)::BIGINT AS from_cents,
       coalesce(sum(later), 0)::BIGINT AS to_cents
FROM tiers GROUP BY ALL
"""

COHORT_ACTIVITY = f"""
WITH cohorts AS (
    SELECT member_no, join_date, date_trunc('month', join_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
    FROM member_accounts
)
SELECT cohort_month, datediff('month', join_date, purchase_date)::INT AS months_since_join,
       cohort_size, count(DISTINCT member_no) AS active_members,
       active_members / cohort_size AS active_share, sum(cents)::BIGINT AS spend_cents
FROM cohorts JOIN ({RECEIPTS}) USING (member_no) WHERE purchase_date >= join_date
GROUP BY cohort_month, months_since_join, cohort_size
"""

MEMBERSHIP_ROLL_FORWARD = f"""
WITH counted AS (
    SELECT * FROM ({RENEWALS}) JOIN member_accounts USING (member_no) WHERE due_date > join_date
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(due_date)), max(due_date),
                                  INTERVAL 1 MONTH))::DATE AS report_month
    FROM counted
), states AS (
    SELECT report_month, date_trunc('month', a.join_date) = report_month AS is_new,
           a.join_date < report_month
           AND coalesce(arg_max(churned, due_date) FILTER (due_date < report_month), 0) = 0
               AS was_in,
           a.join_date <= last_day(report_month)
           AND coalesce(arg_max(churned, due_date), 0) = 0 AS is_in
    FROM months CROSS JOIN member_accounts a
    LEFT JOIN counted c ON c.member_no = a.member_no AND due_date <= last_day(report_month)
    WHERE a.join_date IS NOT NULL GROUP BY report_month, a.member_no, a.join_date
)
SELECT report_month, count(*) FILTER (was_in) AS opening, count(*) FILTER (is_new) AS joined,
       count(*) FILTER ((was_in OR is_new) AND NOT is_in) AS lost,
       count(*) FILTER (is_in AND NOT (was_in OR is_new)) AS returned,
       count(*) FILTER (is_in) AS closing, lost / nullif(opening, 0) AS churn_rate
FROM states GROUP BY report_month
"""
