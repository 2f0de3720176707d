WITH history AS (SELECT DISTINCT customer_id, field, median_value, scale FROM {{scored_record_cells}}),
raw AS (SELECT DISTINCT * FROM credit_feed),
cells AS (
    FROM {{parsed_raw}} UNPIVOT (observed FOR field IN (age, num_bank_accounts, num_credit_card, total_emi_per_month))
)
SELECT feed_no, field, customer_id, observed, CASE
    WHEN observed = median_value THEN 0
    WHEN scale > 0 THEN (observed - median_value) / scale
    ELSE sign(observed - median_value) * 'inf'::DOUBLE
END AS z
FROM cells JOIN history USING (customer_id, field)
WHERE CASE field WHEN 'age' THEN z > 80 WHEN 'total_emi_per_month' THEN z > 10000 ELSE abs(z) > 2 END
