"""DuckDB SQL equivalents of the ``modelling`` plans that do not require a fitted model."""

from holdfast.plans.inputs_sql import FINITE_MEMBERS, rfm_scores_sql
from holdfast.plans.members_sql import BUILD_MEMBERS

_COMPLETE_MEMBERS = (
    f"SELECT * FROM ({FINITE_MEMBERS}) WHERE COLUMNS(* EXCLUDE join_date) IS NOT NULL"
)

FEATURE_MATRIX = f"""
SELECT member_no, has_credit_card,
       (dense_rank() OVER (ORDER BY visit_frequency) - 1)::INT AS visit_freq_enc,
       recency_days, frequency_annual, monetary_annual, avg_transaction_value, r, f, m, rfm_score,
       r * f AS rfm_recency_x_freq, monetary_annual / (frequency_annual + 1e0) AS spend_per_visit,
       (member_tier = 'Gold')::INT AS is_high_value, churned
FROM ({rfm_scores_sql(_COMPLETE_MEMBERS)})
"""

FEATURE_DRIFT = f"""
WITH members AS (
    SELECT *, monetary_annual / (frequency_annual + 1e0) AS spend_per_visit
    FROM (SELECT *, 0 AS is_after FROM ({FINITE_MEMBERS})
          UNION ALL SELECT *, 1 FROM ({BUILD_MEMBERS}))
    WHERE COLUMNS(* EXCLUDE (join_date, churned)) IS NOT NULL
), placed AS (
    SELECT *, sum(1 - is_after) OVER (PARTITION BY column_name) AS n,
           sum(1 - is_after) OVER (PARTITION BY column_name ORDER BY amount)
           - sum(1 - is_after) OVER (PARTITION BY column_name, amount) AS smaller
    FROM members
    UNPIVOT (amount FOR column_name IN (recency_days, frequency_annual, monetary_annual,
                                        avg_transaction_value, spend_per_visit))
), binned(column_name, bin, is_after) AS (
    SELECT column_name, least(5, greatest(1, ceil(5 * smaller / greatest(n - 1, 1))))::VARCHAR,
           is_after
    FROM placed
    UNION ALL SELECT 'has_credit_card', has_credit_card::VARCHAR, is_after FROM members
    UNION ALL SELECT 'visit_frequency', visit_frequency, is_after FROM members
    UNION ALL SELECT 'member_tier', member_tier, is_after FROM members
), shares AS (
    SELECT *, (before + 0.5e0) / sum(before + 0.5e0) OVER (PARTITION BY column_name) AS old_share,
           (after + 0.5e0) / sum(after + 0.5e0) OVER (PARTITION BY column_name) AS new_share
    FROM (SELECT column_name, bin, sum(1 - is_after) AS before, sum(is_after) AS after
          FROM binned GROUP BY ALL)
)
SELECT column_name, sum(before)::BIGINT AS members_before, sum(after)::BIGINT AS members_after,
       sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index
FROM shares GROUP BY ALL
"""
