"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

FINITE_MEMBERS = """
SELECT * REPLACE (
    if(isfinite(monetary_annual), monetary_annual, NULL) AS monetary_annual,
    if(isfinite(avg_transaction_value), avg_transaction_value, NULL) AS avg_transaction_value)
FROM members_raw
"""

VALID_RFM_MEMBERS = """
SELECT * FROM members_raw
WHERE recency_days IS NOT NULL AND frequency_annual IS NOT NULL AND isfinite(monetary_annual)
"""

FINITE_SCORES = """
SELECT * REPLACE (if(isfinite(churn_probability), churn_probability, NULL) AS churn_probability)
FROM score_log
"""

RUN_SCORES = f"""
SELECT * FROM ({FINITE_SCORES})
QUALIFY row_number() OVER (PARTITION BY member_no, run_date ORDER BY score_id DESC) = 1
"""

SCORED_MEMBERS = f"""
SELECT m.*, run_date, segment, churn_probability
FROM ({FINITE_MEMBERS}) m
LEFT JOIN (
    SELECT * FROM ({FINITE_SCORES})
    QUALIFY row_number() OVER (PARTITION BY member_no ORDER BY run_date DESC, score_id DESC) = 1
) USING (member_no)
"""

RECEIPTS = """
SELECT DISTINCT receipt_id, member_no, store_no, bought_at, bought_at::DATE AS purchase_date,
       coalesce(amount_cents, 0) AS cents
FROM purchases WHERE bought_at IS NOT NULL
"""

RENEWALS = """
SELECT member_no, due_date, (count(paid_date) = 0)::INT AS churned
FROM renewal_bills GROUP BY ALL
"""


def count_if_sql(condition: str) -> str:
    """Return a SQL aggregate that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def visit_band_sql(visits: str) -> str:
    """Return SQL that buckets a visit count into a visit band."""
    return f"""CASE WHEN {visits} <= 5 THEN 'low' WHEN {visits} <= 19 THEN 'medium'
                    WHEN {visits} >= 20 THEN 'high' END"""


def percentile_sql(spend: str, quantile: float, window: str = "") -> str:
    """Return SQL for an interpolated spend percentile over a window.

    The result is rounded to remove floating-point noise.
    """
    return f"round(quantile_cont({spend}, {quantile}) OVER ({window}), 6)"


def tier_sql(spend: str, window: str = "") -> str:
    """Return SQL that assigns a tier by spend percentile within a window."""
    return f"""CASE WHEN {spend} > {percentile_sql(spend, 0.85, window)} THEN 'Gold'
                    WHEN {spend} > {percentile_sql(spend, 0.5, window)} THEN 'Silver'
                    WHEN {spend} IS NOT NULL THEN 'Bronze' END"""


def z_score_sql(expr: str) -> str:
    """Return SQL for a z-score over all rows, which is 0 if all values are equal."""
    return f"""if(min({expr}) OVER () = max({expr}) OVER (), {expr} * 0e0,
                  ({expr} - avg({expr}) OVER ()) / stddev_pop({expr}) OVER ())"""


def rounded(expr: str, decimals: int = 0) -> str:
    """Return SQL that scales a double by ``10**decimals``, rounds half to even and scales back."""
    return f"round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals}"


def rfm_scores_sql(members_query: str) -> str:
    """Return SQL that adds RFM scores to a query's rows, using exact global ranks."""

    def quintile(rank: str) -> str:
        return f"greatest(1, ceil(5 * ({rank} - 1) / greatest(count(*) OVER () - 1, 1)))::INT"

    return f"""
    SELECT *, r + f + m AS rfm_score FROM (
        SELECT *, 6 - {quintile("rank() OVER (ORDER BY recency_days)")} AS r,
               {quintile("row_number() OVER (ORDER BY frequency_annual, member_no)")} AS f,
               {quintile("row_number() OVER (ORDER BY monetary_annual, member_no)")} AS m
        FROM ({members_query}))
    """


CANDIDATES = f"""
SELECT *, coalesce(has_credit_card = 0 AND member_tier IN ('Gold', 'Silver'), false) AS in_card,
       coalesce(visit_frequency = 'low', false) AS in_engagement,
       coalesce(monetary_annual >= {percentile_sql("monetary_annual", 0.85)}, false) AS in_vip
FROM ({SCORED_MEMBERS})
"""
