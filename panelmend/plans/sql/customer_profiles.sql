WITH cleaned AS (
    SELECT * FROM {{clean_credit_records}} WHERE customer_id IS NOT NULL
), usual AS (
    SELECT customer_id, credit_score AS usual_score
    FROM cleaned
    WHERE credit_score IN ('Good', 'Poor', 'Standard')
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, credit_score) = 1
)
SELECT customer_id, count(*) OVER customer AS n_rows, age, occupation, annual_income, num_of_loan, credit_history_age,
    median(monthly_balance) OVER customer AS median_balance, usual_score
FROM cleaned LEFT JOIN usual USING (customer_id)
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_no = max(row_no) OVER customer
