SELECT row_no, customer_id, age FROM {{clean_credit_records}}
