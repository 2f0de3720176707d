WITH cases AS (
    SELECT field, unnest([2, 5, 10, 80, 1000, 10000]) AS threshold
    FROM unnest(['age', 'num_bank_accounts', 'num_credit_card', 'total_emi_per_month']) AS fields (field)
)
SELECT field, threshold, count(z) AS n_scored, count(*) FILTER (z > threshold) AS n_above,
    count(*) FILTER (z < -threshold) AS n_below, count(DISTINCT customer_id) FILTER (abs(z) > threshold) AS n_customers
FROM cases LEFT JOIN {{scored_record_cells}} USING (field)
GROUP BY ALL
