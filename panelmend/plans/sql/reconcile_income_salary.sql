SELECT row_no, customer_id, annual_income, monthly_inhand_salary FROM {{clean_credit_records}}
