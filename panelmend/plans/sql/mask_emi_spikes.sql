SELECT row_no, cleaned.customer_id, cleaned.total_emi_per_month,
    typed.total_emi_per_month IS DISTINCT FROM cleaned.total_emi_per_month AS masked
FROM {{clean_credit_records}} AS cleaned JOIN {{parse_raw_records}} AS typed USING (row_no)
