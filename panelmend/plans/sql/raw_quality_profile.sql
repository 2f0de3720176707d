SELECT field, count(*) - count(raw_text) AS n_null, count(raw_text) - count(value) AS n_invalid,
    count(value) AS n_valid, if(is_text, count(DISTINCT value), count(DISTINCT number)) AS n_distinct,
    min(number) AS min_value, max(number) AS max_value
FROM {{typed_cells}}
GROUP BY field, is_text
