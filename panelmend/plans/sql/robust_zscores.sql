SELECT row_no, credit_records.customer_id,
    max(z) FILTER (field = 'age') AS age_z,
    max(z) FILTER (field = 'num_bank_accounts') AS accounts_z,
    max(z) FILTER (field = 'num_credit_card') AS cards_z,
    max(z) FILTER (field = 'total_emi_per_month') AS emi_z
FROM credit_records LEFT JOIN {{scored_record_cells}} ON row_no = place
GROUP BY ALL
