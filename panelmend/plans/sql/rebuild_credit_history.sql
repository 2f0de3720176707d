SELECT row_no, customer_id, credit_history_age FROM {{clean_credit_records}}
