SELECT row_no, customer_id, payment_of_min_amount FROM {{clean_credit_records}}
