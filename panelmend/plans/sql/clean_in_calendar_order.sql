WITH raw AS (
    SELECT credit_records.*, '' AS data_set, row_number() OVER (ORDER BY month_no NULLS LAST, row_no) AS place
    FROM credit_records JOIN {{record_months}} USING (row_no)
)
SELECT row_no, cleaned.* EXCLUDE (data_set, place) FROM {{cleaned_raw}} AS cleaned JOIN raw USING (place)
