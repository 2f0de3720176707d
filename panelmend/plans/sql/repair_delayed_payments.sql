SELECT row_no, customer_id, num_of_delayed_payment FROM {{clean_credit_records}}
