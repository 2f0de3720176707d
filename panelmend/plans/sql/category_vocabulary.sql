WITH cleaned AS {{clean_credit_records}}
SELECT feature, category, feature || '_' || category AS indicator,
    (row_number() OVER (ORDER BY feature_no, category) - 1)::INT AS feature_index, count(*) AS n
FROM {{feature_cells}}
GROUP BY feature_no, feature, category
