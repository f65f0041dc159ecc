"""DuckDB SQL reference queries for the ``campaigns`` jobs."""

from holdfast.plans.inputs_sql import (
    CANDIDATES,
    RECEIPTS,
    RENEWALS,
    SCORED_MEMBERS,
    count_if_sql,
    rounded,
)

_AT_RISK_HIGH_VALUE_FILTER = (
    "churn_probability > 0.5 AND member_tier IN ('Gold', 'Silver')"
)

_CAMPAIGNS = """(VALUES ('card', 1, 0.30e0), ('engagement', 2, 0.20e0), ('vip', 3, 0.40e0))
                campaigns(campaign, priority, rate)"""

_ELIGIBLE = f"""
SELECT * FROM {_CAMPAIGNS} LEFT JOIN ({CANDIDATES}) ON [in_card, in_engagement, in_vip][priority]
"""

CAMPAIGN_IMPACTS = f"""
SELECT campaign, priority, {count_if_sql("churn_probability > 0.5")} AS target_count,
       {rounded("target_count * rate * 65")} AS est_revenue_impact
FROM ({_ELIGIBLE}) GROUP BY campaign, priority, rate
"""

AT_RISK_HIGH_VALUE = f"""
SELECT member_no, member_id, member_tier, monetary_annual, churn_probability
FROM ({SCORED_MEMBERS}) WHERE {_AT_RISK_HIGH_VALUE_FILTER}
"""

CAMPAIGN_AUDIENCES = f"""
SELECT campaign, member_no, priority, member_id, churn_probability
FROM ({_ELIGIBLE}) WHERE churn_probability > 0.5
"""

REVENUE_RECOVERY = f"""
SELECT count(*) AS at_risk_high_value, count(*) * 130 * 0.5e0 AS revenue_opportunity,
       (SELECT sum(est_revenue_impact) FROM ({CAMPAIGN_IMPACTS})) AS campaign_opportunity
FROM ({AT_RISK_HIGH_VALUE})
"""

AUDIENCE_OVERLAP = f"""
SELECT *, members * (in_card * 0.3e0 + in_engagement * 0.2e0 + in_vip * 0.4e0) * 65
           AS summed_impact,
       members * greatest(in_card * 0.3e0, in_engagement * 0.2e0, in_vip * 0.4e0) * 65
           AS single_impact
FROM (
    SELECT in_card::INT AS in_card, in_engagement::INT AS in_engagement, in_vip::INT AS in_vip,
           count(*) AS members
    FROM ({CANDIDATES}) WHERE churn_probability > 0.5 GROUP BY ALL)
"""

THRESHOLD_REVENUE_SCENARIOS = f"""
SELECT campaign, threshold_pct,
       {count_if_sql("churn_probability >= threshold_pct / 100")} AS target_count,
       {rounded("target_count * rate * 65")} AS est_revenue_impact
FROM (SELECT *, unnest(range(30, 70))::INT AS threshold_pct FROM ({_ELIGIBLE}))
GROUP BY campaign, threshold_pct, rate
"""

NEXT_CAMPAIGN_PER_MEMBER = f"""
SELECT member_no, arg_min(campaign, priority) AS campaign, count(*)::INT AS open_campaigns,
       churn_probability
FROM ({CAMPAIGN_AUDIENCES}) a
WHERE NOT EXISTS (
    SELECT 1 FROM campaign_contacts c
    WHERE c.member_no = a.member_no AND c.campaign = a.campaign
      AND DATE '2024-12-01' - sent_at::DATE BETWEEN 1 AND 90)
GROUP BY member_no, churn_probability
"""

STORE_OUTREACH_LIST = f"""
SELECT store_no, (row_number() OVER by_stake)::INT AS place, store_name, member_no, member_id,
       churn_probability * monetary_annual AS spend_at_risk
FROM ({SCORED_MEMBERS}) JOIN member_accounts USING (member_no)
JOIN stores ON store_no = home_store_no
WHERE churn_probability > 0.5 AND monetary_annual > 0
WINDOW by_stake AS (PARTITION BY store_no
                    ORDER BY churn_probability * monetary_annual DESC, member_no)
QUALIFY place <= 10
"""

REVENUE_AT_RISK_BY_STORE = f"""
SELECT ['store', 'region', 'total'][1 + grouping(region_name) + grouping(store_no)] AS level,
       region_name, store_no, count(*) AS members, {count_if_sql("churn_probability > 0.5")} AS at_risk,
       65 * coalesce(sum(churn_probability), 0) AS expected_fee_loss,
       {count_if_sql(_AT_RISK_HIGH_VALUE_FILTER)} * 130 * 0.5e0 AS revenue_opportunity
FROM ({SCORED_MEMBERS}) LEFT JOIN member_accounts USING (member_no)
LEFT JOIN stores ON store_no = home_store_no
GROUP BY ROLLUP (region_name, store_no) HAVING count(*) > 0
"""

CAMPAIGN_WIN_BACK = f"""
WITH targeted AS (
    SELECT campaign, member_no, due_date, churned, bool_or(is_control = 0) AS is_treated
    FROM ({RENEWALS}) JOIN campaign_contacts USING (member_no)
    WHERE due_date - sent_at::DATE BETWEEN 1 AND 90 GROUP BY ALL
)
SELECT campaign, {count_if_sql("is_treated")} AS treated, {count_if_sql("NOT is_treated")} AS controls,
       avg(churned) FILTER (is_treated) AS treated_churn,
       avg(churned) FILTER (NOT is_treated) AS control_churn,
       1 - treated_churn / nullif(control_churn, 0) AS win_back_rate,
       treated * (control_churn - treated_churn) * 65 AS recovered_revenue
FROM targeted GROUP BY campaign
"""

MEASURED_CAMPAIGN_IMPACT = f"""
SELECT campaign, target_count, coalesce(controls, 0) AS controls, win_back_rate, est_revenue_impact,
       {rounded("target_count * win_back_rate * 65")} AS measured_revenue_impact
FROM ({CAMPAIGN_IMPACTS}) LEFT JOIN ({CAMPAIGN_WIN_BACK}) USING (campaign)
"""

CAMPAIGN_SPEND_RESPONSE = f"""
SELECT campaign, is_control, count(DISTINCT contact_id) AS contacts,
       {count_if_sql("bought_at < sent_at")} / contacts AS visits_before,
       {count_if_sql("bought_at >= sent_at")} / contacts AS visits_after,
       sum(if(bought_at < sent_at, cents, 0)) / contacts / 100 AS spend_before,
       sum(if(bought_at >= sent_at, cents, 0)) / contacts / 100 AS spend_after
FROM (SELECT DISTINCT * FROM campaign_contacts WHERE sent_at IS NOT NULL) c
LEFT JOIN ({RECEIPTS}) r ON r.member_no = c.member_no
    AND bought_at >= sent_at - INTERVAL 30 DAYS AND bought_at < sent_at + INTERVAL 30 DAYS
GROUP BY campaign, is_control
"""


def _price_as_of_sql(date_expr: str) -> str:
    return f"""(SELECT cost_cents FROM campaign_costs p
                WHERE p.campaign = o.campaign AND valid_from <= {date_expr}
                ORDER BY valid_from DESC, cost_id DESC LIMIT 1)"""


CAMPAIGN_BUDGET_PLAN = f"""
WITH priced AS (
    SELECT *, churn_probability * rate * 65 AS expected_revenue,
           {_price_as_of_sql("DATE '2024-12-01'")} AS cost_cents
    FROM ({_ELIGIBLE}) o WHERE churn_probability > 0.5
), best AS (
    SELECT *, expected_revenue * 100 / cost_cents AS payback FROM priced WHERE payback > 1
    QUALIFY row_number() OVER (PARTITION BY member_no ORDER BY payback DESC, priority) = 1
)
SELECT member_no, campaign, row_number() OVER queue AS place, churn_probability, expected_revenue,
       cost_cents, payback, (sum(cost_cents) OVER queue)::BIGINT AS spent_cents
FROM best WINDOW queue AS (ORDER BY payback DESC, member_no)
QUALIFY spent_cents <= 30 * (SELECT count(*) FROM members_raw)
"""

CAMPAIGN_ROI = f"""
WITH priced AS (
    SELECT *, {_price_as_of_sql("sent_at::DATE")} AS price
    FROM (SELECT DISTINCT * FROM campaign_contacts) o
), costs AS (
    SELECT campaign, {count_if_sql("is_control = 0")} AS offers,
           {count_if_sql("is_control = 0 AND price IS NULL")} AS unpriced,
           coalesce(sum(price) FILTER (is_control = 0), 0)::BIGINT AS cost_cents
    FROM priced GROUP BY campaign
)
SELECT costs.*, recovered_revenue, recovered_revenue - cost_cents / 100 AS net_revenue,
       net_revenue / nullif(cost_cents / 100, 0) AS roi
FROM costs LEFT JOIN ({CAMPAIGN_WIN_BACK}) USING (campaign)
"""
