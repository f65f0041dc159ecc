"""DuckDB SQL equivalents of the ``intake`` plans."""

from holdfast.plans.inputs_sql import RECEIPTS, count_if_sql

VALIDATED_LINES = r"""
WITH trimmed AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS text
    FROM member_csv_lines
), masked AS (
    -- Every second stretch between quotes is inside them; its commas must not split.
    SELECT *, array_to_string(list_transform(string_split(text, '"'),
        lambda part, place: if(place % 2 = 0, replace(part, ',', ';'), part)), '"') AS safe
    FROM trimmed
), split AS (
    SELECT *, [regexp_replace(part, '(?s)^"(.*)"$', '\1') FOR part IN string_split(safe, ',')] AS f
    FROM masked
), judged AS (
    SELECT *, CASE
        WHEN len(f) <> 10 THEN 'field_count'
        WHEN f[1] NOT SIMILAR TO 'M[0-9]{6,18}' THEN 'member_id'
        WHEN f[2] NOT SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' OR f[2] LIKE '0000%'
             OR try_cast(f[2] AS DATE) IS NULL THEN 'join_date'
        WHEN f[3] NOT IN ('0', '1') THEN 'has_credit_card'
        WHEN f[4] NOT IN ('low', 'medium', 'high') THEN 'visit_frequency'
        WHEN f[5] NOT SIMILAR TO '[0-9]{1,9}' THEN 'recency_days'
        WHEN f[6] NOT SIMILAR TO '[0-9]{1,9}' THEN 'frequency_annual'
        WHEN f[7] NOT SIMILAR TO '-?[0-9]{1,15}(\.[0-9]+)?' THEN 'monetary_annual'
        WHEN f[8] NOT SIMILAR TO '-?[0-9]{1,15}(\.[0-9]+)?' THEN 'avg_transaction_value'
        WHEN f[9] NOT IN ('Gold', 'Silver', 'Bronze') THEN 'member_tier'
        WHEN f[10] NOT IN ('0', '1') THEN 'churned' END AS reason
    FROM split
)
SELECT *, if(reason IS NULL, try_cast(f[1][2:] AS BIGINT), NULL) AS member_no,
       CASE WHEN reason IS NULL THEN 'accepted'
            WHEN text = '' OR starts_with(text, 'member_id,') THEN 'skipped'
            ELSE 'rejected' END AS status
FROM judged
"""

INGEST_MEMBER_CSV = f"""
SELECT line_id, export_date, member_no, f[1] AS member_id, try_cast(f[2] AS DATE) AS join_date,
       try_cast(f[3] AS INT) AS has_credit_card, f[4] AS visit_frequency,
       try_cast(f[5] AS INT) AS recency_days, try_cast(f[6] AS INT) AS frequency_annual,
       try_cast(f[7] AS DOUBLE) AS monetary_annual,
       try_cast(f[8] AS DOUBLE) AS avg_transaction_value,
       f[9] AS member_tier, try_cast(f[10] AS INT) AS churned
FROM ({VALIDATED_LINES}) WHERE status = 'accepted'
"""

QUARANTINE_MEMBER_CSV = f"""
SELECT line_id, file_name, reason, line_text FROM ({VALIDATED_LINES}) WHERE status = 'rejected'
"""

UPSERT_MEMBERS = f"""
WITH winners AS (
    SELECT * FROM ({INGEST_MEMBER_CSV})
    QUALIFY row_number() OVER (PARTITION BY member_no ORDER BY export_date DESC, line_id DESC) = 1
)
SELECT *, NULL::DATE AS export_date, NULL::BIGINT AS line_id
FROM members_raw ANTI JOIN winners USING (member_no)
UNION ALL BY NAME SELECT * FROM winners
"""

INCREMENTAL_MEMBER_ACTIVITY = f"""
SELECT member_no, date_trunc('month', purchase_date)::DATE AS activity_month, count(*) AS visits,
       sum(cents)::BIGINT AS spend_cents, max(purchase_date) AS last_purchase_date
FROM ({RECEIPTS}) WHERE member_no IS NOT NULL GROUP BY ALL
"""

PURCHASE_LOAD_AUDIT = f"""
SELECT received_at::DATE AS received_date, sum(copies)::BIGINT AS delivered_rows,
       count(*) AS receipts,
       {count_if_sql("received_at > bought_at + INTERVAL 24 HOURS")} AS late,
       {count_if_sql("p.member_no IS NULL")} AS no_member,
       {count_if_sql("bought_at IS NULL")} AS no_time,
       {count_if_sql("amount_cents IS NULL")} AS no_amount,
       {count_if_sql("p.member_no IS NOT NULL AND a.member_no IS NULL")} AS unknown_member,
       {count_if_sql("p.store_no IS NOT NULL AND s.store_no IS NULL")} AS unknown_store,
       {count_if_sql("amount_cents < 0")} AS refunds
FROM (SELECT *, count(*) AS copies FROM purchases GROUP BY ALL) p
LEFT JOIN member_accounts a ON a.member_no = p.member_no
LEFT JOIN stores s ON s.store_no = p.store_no
GROUP BY ALL
"""
