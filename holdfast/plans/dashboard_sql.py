"""DuckDB SQL reference queries for the ``dashboard`` jobs."""

from holdfast.plans.campaigns_sql import CAMPAIGN_IMPACTS
from holdfast.plans.inputs_sql import SCORED_MEMBERS, count_if_sql, rounded
from holdfast.policy import CAMPAIGNS

OVERVIEW_KPIS = f"""
SELECT count(*) AS members, {count_if_sql("churned = 1")} AS churners,
       churners / nullif(members, 0) AS churn_rate,
       {count_if_sql("churn_probability > 0.5")} AS at_risk, avg(monetary_annual) AS avg_monetary,
       avg(((churn_probability > 0.5)::INT = churned)::INT) AS accuracy
FROM ({SCORED_MEMBERS})
"""

DASH_OVERVIEW = f"""
SELECT unnest([1, 2, 3, 4, 5, 6]) AS row_no,
       unnest(['Total Members', 'Historical Churn Count', 'Historical Churn Rate',
               'Predicted At-Risk Members', 'Avg Annual Spend ($)', 'Model Accuracy']) AS metric,
       unnest([format('{{:,}}', members), format('{{:,}}', churners),
               format('{{:.1f}}%', churn_rate * 100), format('{{:,}}', at_risk),
               format('{{:,}}', round_even(avg_monetary, 0)::BIGINT),
               format('{{}}%', round_even(accuracy * 100, 0)::INT)]) AS value
FROM ({OVERVIEW_KPIS})
"""

DASH_SEGMENTS = f"""
SELECT row_number() OVER (ORDER BY segment)::INT AS row_no, *,
       {rounded("member_count * churn_rate * 65")} AS revenue_at_risk
FROM (
    SELECT segment, count(*) AS member_count, {rounded("avg(churned)", 2)} AS churn_rate,
           {rounded("avg(recency_days)", 2)} AS avg_recency,
           {rounded("avg(frequency_annual)", 2)} AS avg_frequency,
           {rounded("avg(monetary_annual)", 2)} AS avg_monetary,
           {rounded("avg(has_credit_card)", 2)} AS credit_card_pct
    FROM ({SCORED_MEMBERS}) WHERE segment IS NOT NULL GROUP BY ALL)
"""

DASH_CHURN_DRIVERS = f"""
WITH stacked(block, driver, stored, category, churned) AS (
    SELECT 1, 'Credit Card', has_credit_card::VARCHAR,
           ['No Credit Card', 'Has Credit Card'][has_credit_card + 1], churned FROM members_raw
    UNION ALL
    SELECT 2, 'Visit Frequency', visit_frequency, visit_frequency, churned FROM members_raw
    UNION ALL
    SELECT 3, 'Member Tier', member_tier, member_tier, churned FROM members_raw
)
SELECT row_number() OVER (ORDER BY block, stored)::INT AS row_no, driver, category,
       {rounded("avg(churned)", 3)} AS churn_rate
FROM stacked WHERE stored IS NOT NULL GROUP BY block, driver, stored, category
"""

DASH_RECOMMENDATIONS = f"""
SELECT priority AS row_no, priority,
       ['Credit Card Promotion', 'Engagement Campaign',
        'VIP Retention Program'][priority] AS action,
       ['At-Risk Non-Card Holders (Gold/Silver)', 'At-Risk Low-Frequency Visitors',
        'At-Risk Top 15% by Spend'][priority] AS target_segment,
       target_count, {[campaign.rationale for campaign in CAMPAIGNS]}[priority] AS rationale,
       est_revenue_impact
FROM ({CAMPAIGN_IMPACTS})
"""


def _cells(page_name: str, page_query: str) -> str:
    is_text = """column_name IN ('metric', 'value', 'segment', 'driver', 'category', 'action',
                                 'target_segment', 'rationale')"""
    return f"""
    SELECT '{page_name}' AS page, row_no::INT AS row_no, column_name,
           if({is_text}, cell, NULL) AS text_value,
           if({is_text}, NULL, cell)::DOUBLE AS number_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({page_query}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    """


EXPORT_DASHBOARD = " UNION ALL ".join(
    [
        _cells("dash_overview", DASH_OVERVIEW),
        _cells("dash_segments", DASH_SEGMENTS),
        _cells("dash_churn_drivers", DASH_CHURN_DRIVERS),
        _cells("dash_recommendations", DASH_RECOMMENDATIONS),
    ]
)
