"""DuckDB SQL equivalents of the ``streams`` output tables after all input is processed."""

from holdfast.plans.inputs_sql import (
    RECEIPTS,
    RUN_SCORES,
    SCORED_MEMBERS,
    visit_band_sql,
    count_if_sql,
)
from holdfast.plans.intake_sql import VALIDATED_LINES

STREAM_MEMBER_PROFILE = f"""
SELECT member_no, min(DATE '2026-01-01' - purchase_date)::INT AS recency_days,
       count(*)::INT AS frequency_annual, sum(cents) / 100 AS monetary_annual,
       {visit_band_sql("count(*)")} AS visit_frequency
FROM ({RECEIPTS})
WHERE member_no IS NOT NULL AND DATE '2026-01-01' - purchase_date BETWEEN 1 AND 365
GROUP BY member_no
"""

STREAM_DAILY_TIER_SPEND = f"""
SELECT purchase_date, coalesce(member_tier, 'Unknown') AS member_tier, count(*) AS visits,
       count(DISTINCT member_no) AS shoppers, sum(cents)::BIGINT AS spend_cents
FROM ({RECEIPTS}) LEFT JOIN members_raw USING (member_no) GROUP BY ALL
"""

STREAM_LAPSE_ALERTS = f"""
SELECT member_no, purchase_date AS last_purchase_date,
       lead(purchase_date) OVER (PARTITION BY member_no ORDER BY purchase_date) AS returned_on,
       (coalesce(returned_on, DATE '2026-01-01') - purchase_date)::INT AS days_away
FROM (SELECT DISTINCT member_no, purchase_date FROM ({RECEIPTS}))
WHERE member_no IS NOT NULL AND purchase_date < DATE '2026-01-01'
QUALIFY days_away > 90
"""

STREAM_CAMPAIGN_CONVERSIONS = """
SELECT DISTINCT contact_id, receipt_id, member_no, campaign, is_control, amount_cents,
       (epoch_us(bought_at) - epoch_us(sent_at)) // 1000000 AS delay_seconds
FROM campaign_contacts JOIN purchases USING (member_no)
WHERE amount_cents > 0 AND bought_at >= sent_at AND bought_at < sent_at + INTERVAL 14 DAYS
"""

STREAM_SEGMENT_DASHBOARD = f"""
SELECT segment, count(*) AS members, {count_if_sql("churn_probability > 0.5")} AS at_risk,
       {count_if_sql("churn_probability > 0.5 AND member_tier IN ('Gold', 'Silver')")}
           AS at_risk_high_value,
       at_risk_high_value * 130 * 0.5e0 AS revenue_opportunity
FROM ({SCORED_MEMBERS}) WHERE segment IS NOT NULL GROUP BY segment
"""

STREAM_RISK_ALERTS = f"""
SELECT member_no, run_date, churn_probability,
       lag(churn_probability) OVER (PARTITION BY member_no ORDER BY run_date)
           AS previous_probability
FROM ({RUN_SCORES}) WHERE churn_probability IS NOT NULL
QUALIFY churn_probability > 0.5 AND coalesce(previous_probability, 0) <= 0.5
"""

STREAM_CSV_INTAKE = f"""
SELECT file_name, count(*) AS line_count, {count_if_sql("status = 'accepted'")} AS accepted,
       {count_if_sql("status = 'skipped'")} AS skipped, {count_if_sql("status = 'rejected'")} AS rejected,
       count(DISTINCT member_no) AS members
FROM ({VALIDATED_LINES}) GROUP BY ALL
"""
