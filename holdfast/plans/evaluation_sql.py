"""DuckDB SQL reference queries for the ``evaluation`` jobs."""

from holdfast.plans.inputs_sql import RENEWALS, RUN_SCORES, SCORED_MEMBERS, count_if_sql
from holdfast.plans.members_sql import RULE_CHURN_SCORE

_LABELLED_SCORES = f"""
SELECT *, churn_probability AS p FROM ({SCORED_MEMBERS})
WHERE churn_probability IS NOT NULL AND churned IS NOT NULL
"""

_ACCURACY = "avg(((p > 0.5)::INT = churned)::INT)"

# ROC AUC via the Mann-Whitney U statistic, using each row's ``mid_rank`` by probability.
_ROC_AUC = """(sum(mid_rank * churned) - sum(churned) * (sum(churned) + 1) / 2)
              / nullif(sum(churned) * sum(1 - churned), 0)"""


def _mid_rank_sql(partition_by: str) -> str:
    window = f"OVER (PARTITION BY {partition_by} ORDER BY p)"
    return f"(rank() {window} + count(*) {window}) / 2 AS mid_rank"


THRESHOLD_SWEEP = f"""
WITH tried AS (
    SELECT p, churned, unnest(range(30, 70)) AS threshold_pct FROM ({_LABELLED_SCORES})
), counts AS (
    SELECT threshold_pct::INT AS threshold_pct,
           {count_if_sql("p >= threshold_pct / 100 AND churned = 1")} AS true_pos,
           {count_if_sql("p >= threshold_pct / 100 AND churned = 0")} AS false_pos,
           {count_if_sql("p < threshold_pct / 100 AND churned = 0")} AS true_neg,
           {count_if_sql("p < threshold_pct / 100 AND churned = 1")} AS false_neg,
           avg(((p >= threshold_pct / 100)::INT = churned)::INT) AS accuracy
    FROM range(30, 70) grid(threshold_pct) LEFT JOIN tried USING (threshold_pct) GROUP BY ALL
)
SELECT *, (threshold_pct = coalesce((
    SELECT threshold_pct FROM counts WHERE accuracy > 0
    ORDER BY true_pos + true_neg DESC, threshold_pct LIMIT 1), 50))::INT AS is_best
FROM counts
"""

MODEL_REPORT = f"""
WITH best AS (
    SELECT * FROM ({THRESHOLD_SWEEP}) WHERE is_best = 1
), classes AS (
    SELECT section, coalesce(hits / nullif(predicted, 0), 0) AS "precision",
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           support::DOUBLE AS support
    FROM (SELECT 'class_0', true_neg, true_neg + false_neg, true_neg + false_pos FROM best
          UNION ALL
          SELECT 'class_1', true_pos, true_pos + false_pos, true_pos + false_neg FROM best
    ) counts(section, hits, predicted, support)
), figures AS (
    SELECT * FROM classes
    UNION ALL SELECT 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support) FROM classes
    UNION ALL SELECT 'weighted_avg',
        coalesce(sum(COLUMNS('precision|recall|f1') * support) / nullif(sum(support), 0), 0),
        sum(support) FROM classes
), revenue AS (
    SELECT count(*) AS members FROM ({SCORED_MEMBERS})
    WHERE churn_probability > 0.5 AND member_tier IN ('Gold', 'Silver')
)
SELECT * FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE section) INTO NAME metric VALUE value)
UNION ALL SELECT 'model', 'threshold', threshold_pct / 100 FROM best
UNION ALL SELECT 'model', 'accuracy', accuracy FROM best
UNION ALL SELECT 'model', 'roc_auc', {_ROC_AUC} FROM (SELECT *, {_mid_rank_sql("0")} FROM ({_LABELLED_SCORES}))
UNION ALL SELECT 'revenue', 'at_risk_high_value', members FROM revenue
UNION ALL SELECT 'revenue', 'revenue_opportunity', members * 130 * 0.5e0 FROM revenue
"""

AUC_BY_RUN = f"""
WITH judged AS (
    SELECT run_date, model_version, churn_probability AS p, churned
    FROM ({RUN_SCORES}) JOIN members_raw USING (member_no)
    WHERE churn_probability IS NOT NULL AND churned IS NOT NULL
)
SELECT run_date, model_version, count(*) AS members, sum(churned)::BIGINT AS churners,
       {_ROC_AUC} AS roc_auc, {_ACCURACY} AS accuracy
FROM (SELECT *, {_mid_rank_sql("run_date, model_version")} FROM judged) GROUP BY ALL
"""

CLASS_METRICS_BY_TIER = f"""
WITH counts AS (
    SELECT member_tier, label, {count_if_sql("churned = label")} AS support,
           {count_if_sql("(p > 0.5)::INT = label")} AS predicted,
           {count_if_sql("churned = label AND (p > 0.5)::INT = label")} AS hits,
           {_ACCURACY} AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS label FROM ({_LABELLED_SCORES}))
    WHERE member_tier IS NOT NULL GROUP BY ALL
)
SELECT member_tier, label, support, predicted,
       coalesce(hits / nullif(predicted, 0), 0) AS "precision",
       coalesce(hits / nullif(support, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, accuracy
FROM counts
"""

SCORE_CURVES = f"""
WITH points AS (
    SELECT DISTINCT p AS threshold, sum(churned) OVER (ORDER BY p DESC)::BIGINT AS true_pos,
           sum(1 - churned) OVER (ORDER BY p DESC)::BIGINT AS false_pos
    FROM ({_LABELLED_SCORES})
)
SELECT *, true_pos / (true_pos + false_pos) AS "precision",
       true_pos / nullif(max(true_pos) OVER (), 0) AS recall,
       false_pos / nullif(max(false_pos) OVER (), 0) AS false_pos_rate
FROM points
"""

GAINS_BY_DECILE = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY p DESC, member_no) AS k, count(*) OVER () AS n,
           nullif(sum(churned) OVER (), 0) AS all_churners
    FROM ({_LABELLED_SCORES})
), deciles AS (
    SELECT (1 + 10 * (k - 1) // n)::INT AS decile, count(*) AS members,
           sum(churned)::BIGINT AS churners, min(p) AS min_probability, avg(churned) AS churn_rate,
           n, all_churners
    FROM ranked GROUP BY ALL
)
SELECT * EXCLUDE (n, all_churners), churn_rate / (all_churners / n) AS lift,
       sum(churners) OVER (ORDER BY decile) / all_churners AS captured_share
FROM deciles
"""

SCORE_CALIBRATION = f"""
SELECT least(floor(p * 10), 9)::INT AS score_bin, count(*) AS members, avg(p) AS mean_probability,
       avg(churned) AS churn_rate, avg((p - churned) ** 2) AS brier
FROM ({_LABELLED_SCORES}) GROUP BY ALL
"""

SCORECARD_VS_MODEL = f"""
WITH shared AS (
    SELECT * FROM ({_LABELLED_SCORES}) JOIN ({RULE_CHURN_SCORE}) USING (member_no) WHERE rule_score NOTNULL
), stacked AS (
    SELECT 'model' AS scorer, p, rule_score AS other, churned FROM shared
    UNION ALL SELECT 'rule', rule_score, p, churned FROM shared
)
SELECT scorer, count(p) AS members, {count_if_sql("p > 0.5")} AS flagged, {_ACCURACY} AS accuracy,
       {_ROC_AUC} AS roc_auc, avg((p - churned) ** 2) AS brier,
       {count_if_sql("(p > 0.5)::INT = churned AND (other > 0.5)::INT <> churned")} AS only_correct
FROM (VALUES ('model'), ('rule')) scorers(scorer)
LEFT JOIN (SELECT *, {_mid_rank_sql("scorer")} FROM stacked) USING (scorer) GROUP BY ALL
"""

RENEWAL_BACKTEST = f"""
WITH scored AS (
    SELECT *, (SELECT churn_probability FROM score_log s
               WHERE s.member_no = r.member_no AND run_date < due_date
                 AND isfinite(churn_probability)
               ORDER BY run_date DESC, score_id DESC LIMIT 1) AS p
    FROM ({RENEWALS}) r
)
SELECT date_trunc('month', due_date)::DATE AS due_month, count(*) AS renewals, count(p) AS scored,
       {count_if_sql("p IS NOT NULL AND churned = 1")} AS lost, {count_if_sql("p > 0.5")} AS flagged,
       {count_if_sql("p > 0.5 AND churned = 1")} AS caught, {_ACCURACY} AS accuracy
FROM scored GROUP BY ALL
"""

SCORE_DRIFT = f"""
WITH scores AS (
    SELECT run_date, churn_probability AS p FROM ({RUN_SCORES}) WHERE churn_probability NOTNULL
), beside_base AS (
    SELECT run_date, p, 1 AS own, 0 AS base FROM scores
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT run_date) FROM scores)), p, 0, 1
    FROM scores WHERE run_date = (SELECT min(run_date) FROM scores)
), sized AS (
    SELECT *, sum(own) OVER run AS n, sum(base) OVER run AS base_n,
           abs(sum(own) OVER up_to / n - sum(base) OVER up_to / base_n) AS gap
    FROM beside_base
    WINDOW run AS (PARTITION BY run_date), up_to AS (PARTITION BY run_date ORDER BY p)
), bins AS (
    SELECT run_date, bin,
           (sum(if(least(floor(p * 10), 9) = bin, own, 0)) + 0.5e0) / (max(n) + 5) AS share,
           (sum(if(least(floor(p * 10), 9) = bin, base, 0)) + 0.5e0) / (max(base_n) + 5) AS before
    FROM (SELECT *, unnest(range(10)) AS bin FROM sized) GROUP BY ALL
), stability AS (
    SELECT run_date, sum((share - before) * ln(share / before)) AS stability_index
    FROM bins GROUP BY ALL
)
SELECT run_date, sum(own)::BIGINT AS members, sum(if(p > 0.5, own, 0)) / sum(own) AS at_risk_share,
       stability_index, max(gap) AS max_gap
FROM sized JOIN stability USING (run_date) GROUP BY ALL
"""
