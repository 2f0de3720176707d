WITH customers AS (
    SELECT customer_id, field, mad, count(DISTINCT value) AS n_distinct
    FROM {{scored_record_cells}}
    WHERE mad IS NOT NULL
    GROUP BY ALL
)
SELECT field, max(mad) AS fallback, first(customer_id ORDER BY mad DESC, customer_id) AS set_by,
    count(mad) AS n_customers, count(*) FILTER (mad = 0) AS n_zero_mad,
    count(*) FILTER (mad = 0 AND n_distinct > 1) AS n_using_fallback
FROM unnest(['age', 'num_bank_accounts', 'num_credit_card', 'total_emi_per_month']) AS fields (field)
LEFT JOIN customers USING (field)
GROUP BY field
