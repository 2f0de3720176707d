SELECT row_no, customer_id, interest_rate FROM {{clean_credit_records}}
