"""DuckDB SQL equivalents of the ``segmentation`` jobs."""

from holdfast.plans.inputs_sql import (
    VALID_RFM_MEMBERS,
    RUN_SCORES,
    SCORED_MEMBERS,
    count_if_sql,
    rounded,
    rfm_scores_sql,
    z_score_sql,
)

_Z_SCORES = f"""
{z_score_sql("recency_days")} AS recency_z, {z_score_sql("frequency_annual")} AS frequency_z,
{z_score_sql("monetary_annual")} AS monetary_z
"""

_RUN_PAIRS = """
SELECT run_date AS from_run, lead(run_date) OVER (ORDER BY run_date) AS to_run
FROM (SELECT DISTINCT run_date FROM score_log) QUALIFY to_run IS NOT NULL
"""

_CENTROID_ASSIGNMENTS = f"""
WITH members AS (
    SELECT *, nullif(stddev_pop(recency_days) OVER (), 0) AS recency_sd,
           nullif(stddev_pop(frequency_annual) OVER (), 0) AS frequency_sd,
           nullif(stddev_pop(monetary_annual) OVER (), 0) AS monetary_sd
    FROM ({rfm_scores_sql(VALID_RFM_MEMBERS)})
)
SELECT member_no, (
    SELECT centre_no FROM starting_centres c
    ORDER BY coalesce((m.recency_days - c.recency_days) / recency_sd, 0) ** 2
           + coalesce((m.frequency_annual - c.frequency_annual) / frequency_sd, 0) ** 2
           + coalesce((m.monetary_annual - c.monetary_annual) / monetary_sd, 0) ** 2, centre_no
    LIMIT 1) AS cluster, rfm_score
FROM members m
"""

RFM_SCORE = (
    f"SELECT member_no, r, f, m, rfm_score FROM ({rfm_scores_sql(VALID_RFM_MEMBERS)})"
)

RANK_FIRST = f"""
SELECT member_no, measure, amount,
       row_number() OVER (PARTITION BY measure ORDER BY amount, member_no) AS rank,
       count(*) OVER (PARTITION BY measure) AS members
FROM ({VALID_RFM_MEMBERS}) UNPIVOT (amount FOR measure IN (frequency_annual, monetary_annual))
"""

RFM_CELL_CHURN = f"""
SELECT r, f, m, count(*) AS members, avg(churned) AS churn_rate,
       avg(monetary_annual) AS avg_monetary,
       sum(if(churned = 1, monetary_annual, 0)) AS churned_spend
FROM ({rfm_scores_sql(VALID_RFM_MEMBERS)}) GROUP BY ALL
"""

STANDARDIZE_MEASURES = f"SELECT member_no, {_Z_SCORES} FROM ({VALID_RFM_MEMBERS})"

CLUSTER_RANK = f"""
SELECT *, ['Hibernating', 'At Risk', 'Potential', 'Loyal', 'Champions'][cluster_rank] AS segment
FROM (
    SELECT cluster, count(*) AS members, avg(rfm_score) AS mean_rfm_score,
           row_number() OVER (ORDER BY avg(rfm_score), cluster)::INT AS cluster_rank
    FROM ({_CENTROID_ASSIGNMENTS}) GROUP BY cluster)
"""

ASSIGN_SEGMENTS = f"""
SELECT member_no, cluster, rfm_score, cluster_rank, segment
FROM ({_CENTROID_ASSIGNMENTS}) JOIN ({CLUSTER_RANK}) USING (cluster)
"""

SEGMENT_SEPARATION = f"""
WITH points AS (
    SELECT member_no, segment, {_Z_SCORES} FROM ({SCORED_MEMBERS})
    WHERE segment IS NOT NULL AND recency_days + 0e0 + frequency_annual + monetary_annual NOTNULL
), shapes AS (
    SELECT segment, count(*) AS size, sum(recency_z) AS r, sum(frequency_z) AS f,
           sum(monetary_z) AS m, sum(recency_z ** 2 + frequency_z ** 2 + monetary_z ** 2) AS squares
    FROM points GROUP BY ALL
), summed AS (
    SELECT *, shape.size * (recency_z ** 2 + frequency_z ** 2 + monetary_z ** 2) + shape.squares
              - 2 * (recency_z * shape.r + frequency_z * shape.f + monetary_z * shape.m) AS distance
    FROM (SELECT *, unnest((SELECT list(shapes) FROM shapes)) AS shape FROM points)
), means AS (
    SELECT member_no, segment,
           min(distance / nullif(shape.size - 1, 0)) FILTER (shape.segment = segment) AS a,
           min(distance / shape.size) FILTER (shape.segment <> segment) AS b
    FROM summed GROUP BY ALL
)
SELECT segment, count(*) AS members, avg(silhouette) AS mean_silhouette,
       {count_if_sql("silhouette < 0")} AS misplaced
FROM (SELECT *, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette FROM means)
GROUP BY ALL
"""

SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS count, {rounded("avg(churned)", 2)} AS churn_rate,
       {rounded("avg(monetary_annual)", 2)} AS avg_monetary
FROM ({SCORED_MEMBERS}) WHERE segment IS NOT NULL GROUP BY ALL
"""

SEGMENT_HISTORY = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY member_no ORDER BY run_date)
              - row_number() OVER (PARTITION BY member_no, segment ORDER BY run_date) AS island
    FROM ({RUN_SCORES}) WHERE segment IS NOT NULL
)
SELECT member_no, min(run_date) AS valid_from,
       lead(min(run_date)) OVER (PARTITION BY member_no ORDER BY min(run_date)) AS valid_to,
       segment, count(*) AS runs
FROM islands GROUP BY member_no, segment, island
"""

SEGMENT_MIGRATION = f"""
WITH members AS (
    SELECT from_run, to_run, member_no,
           coalesce(max(segment) FILTER (run_date = from_run), 'Unscored') AS from_segment,
           coalesce(max(segment) FILTER (run_date = to_run), 'Unscored') AS to_segment
    FROM ({_RUN_PAIRS}) JOIN ({RUN_SCORES}) ON run_date IN (from_run, to_run) GROUP BY ALL
)
SELECT from_run, to_run, from_segment, to_segment, count(*) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY from_run, from_segment) AS share
FROM members GROUP BY from_run, to_run, from_segment, to_segment
"""

SEGMENT_FORECAST = f"""
WITH RECURSIVE scores AS (
    SELECT * FROM ({RUN_SCORES}) WHERE segment IS NOT NULL
), seen AS (
    SELECT a.segment AS origin, b.segment AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.segment) AS chance
    FROM ({_RUN_PAIRS}) JOIN scores a ON a.run_date = from_run
    JOIN scores b ON b.run_date = to_run AND b.member_no = a.member_no
    GROUP BY a.segment, b.segment
), chances AS (
    SELECT * FROM seen UNION ALL
    SELECT DISTINCT segment, segment, if(segment IN (SELECT origin FROM seen), 0, 1) FROM scores
), sizes AS (
    SELECT 0 AS step, segment,
           {count_if_sql("run_date = (SELECT max(run_date) FROM score_log)")}::DOUBLE AS members
    FROM scores GROUP BY segment
    UNION ALL
    SELECT step + 1, target, sum(members * chance)
    FROM sizes JOIN chances ON segment = origin WHERE step < 6 GROUP BY step, target
)
SELECT step, segment, members AS expected_members FROM sizes
"""
