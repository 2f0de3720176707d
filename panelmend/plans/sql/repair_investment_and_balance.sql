SELECT row_no, customer_id, amount_invested_monthly, monthly_balance FROM {{clean_credit_records}}
