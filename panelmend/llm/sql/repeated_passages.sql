WITH places AS (
    SELECT doc_id, encode(text) AS bytes, unnest(generate_series(1, strlen(text))) AS place FROM documents
), windows AS (
    SELECT doc_id, place, hex(bytes[place : place]) AS byte,
        CASE WHEN place + 399 <= octet_length(bytes) THEN md5_number(bytes[place : place + 399]) END AS content
    FROM places
), judged AS (
    SELECT *, count(content) OVER (PARTITION BY content) > 1 AS is_repeated FROM windows
), covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS is_removed FROM judged
), runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS starts_span
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (starts_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
