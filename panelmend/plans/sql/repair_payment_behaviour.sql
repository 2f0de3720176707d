SELECT row_no, customer_id, payment_behaviour FROM {{clean_credit_records}}
