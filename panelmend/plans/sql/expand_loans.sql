SELECT row_no, customer_id, num_of_loan, COLUMNS('^last_loan_') FROM {{clean_credit_records}}
