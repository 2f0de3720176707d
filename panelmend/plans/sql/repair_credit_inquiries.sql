SELECT row_no, customer_id, num_credit_inquiries FROM {{clean_credit_records}}
