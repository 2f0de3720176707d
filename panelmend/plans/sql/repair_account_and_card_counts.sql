SELECT row_no, customer_id, num_bank_accounts, num_credit_card FROM {{clean_credit_records}}
