SELECT customer_id, field, count(*) AS n_rows, count(raw_text) AS n_invalid
FROM {{typed_cells}} JOIN credit_records USING (row_no)
WHERE customer_id IS NOT NULL AND field IN (
    'age', 'occupation', 'annual_income', 'monthly_inhand_salary', 'num_bank_accounts', 'num_credit_card',
    'interest_rate', 'num_of_delayed_payment', 'changed_credit_limit', 'num_credit_inquiries', 'credit_mix',
    'credit_history_age', 'payment_of_min_amount', 'amount_invested_monthly', 'payment_behaviour', 'monthly_balance'
)
GROUP BY ALL
HAVING count(value) = 0
