SELECT row_no, customer_id, occupation, credit_mix FROM {{clean_credit_records}}
