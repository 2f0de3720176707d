SELECT row_no, customer_id, changed_credit_limit FROM {{clean_credit_records}}
