WITH cleaned AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM {{clean_credit_records}})
    UNPIVOT INCLUDE NULLS (repaired FOR field IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT row_no, field,
    CASE WHEN value IS NULL THEN 'filled' WHEN repaired IS NULL THEN 'blanked' ELSE 'replaced' END AS action,
    raw_text, if(is_text, NULL, repaired)::DOUBLE AS new_number, if(is_text, repaired, NULL) AS new_text
FROM {{typed_cells}} JOIN cleaned USING (row_no, field)
WHERE if(is_text, value IS DISTINCT FROM repaired, number IS DISTINCT FROM TRY_CAST(repaired AS DOUBLE))
