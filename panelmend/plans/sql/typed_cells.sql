-- One row per record and parsed field, with the raw text and the parsed value as text.
WITH texts AS (
    FROM credit_records UNPIVOT INCLUDE NULLS (raw_text FOR field IN (COLUMNS(* EXCLUDE (row_no))))
), typed AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM {{parse_raw_records}})
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT *,
    field IN (
        'id', 'customer_id', 'occupation', 'type_of_loan', 'credit_mix', 'payment_of_min_amount', 'payment_behaviour',
        'credit_score'
    ) AS is_text,
    if(is_text, NULL, value)::DOUBLE AS number
FROM texts JOIN typed USING (row_no, field)
