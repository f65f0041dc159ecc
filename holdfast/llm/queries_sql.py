"""Plain DuckDB SQL versions of the exactly specified corpus queries, used as test references."""

_LOWER_CASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWER_TEXT_EXPR = f"translate(coalesce(text, ''), {_LOWER_CASE_ARGS})"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALNUM_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_EXPR}, {_ALNUM_WORD_PATTERN}) AS words
              FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWER_TEXT_EXPR}, {_ALNUM_WORD_PATTERN}) AS words,
                 least(len(words), 13) AS size
          FROM benchmark),
windows AS (SELECT item_id, size,
                   unnest([array_to_string(words[i:i + size - 1], ' ')
                           FOR i IN range(1, len(words) - size + 2)]) AS phrase
            FROM items WHERE size > 0),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                                 ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
          FROM placed),
hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
         FROM (SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS phrase
               FROM ahead, (SELECT DISTINCT size FROM windows))
         JOIN windows USING (size, phrase)),
totals AS (SELECT doc_id, count(DISTINCT hit) AS hits, list_sort(list_distinct(list(item))) AS ids
           FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_EXPR}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                  generate_subscripts(words, 1) AS place
           FROM docs),
shingles AS (SELECT DISTINCT doc_id,
                    concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
             FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
             QUALIFY place <= greatest(1, n - 2)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
           FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (SELECT one, other
          FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
          WHERE 100 * n >= 90 * (a.size + b.size - n)),
reach(doc_id, reached) AS (SELECT doc_id, doc_id FROM documents
                           UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (SELECT page_id,
                translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_CASE_ARGS})
                    AS host,
                regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
         FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

TEXT_MEASURES = f"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS body,
                     regexp_extract_all(body, {_NON_WHITESPACE_PATTERN}) AS words,
                     [line FOR line IN string_split(body, chr(10))
                      IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})] AS lines
              FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                  generate_subscripts(words, 1) AS place
           FROM docs),
windows AS (SELECT doc_id, place,
                   string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                               ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
            FROM placed QUALIFY place <= n - 7),
recurring AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS n
            FROM recurring, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""
