WITH modes AS (
    SELECT customer_id, field, value AS mode_value, count(*) AS n
    FROM {{typed_cells}} JOIN credit_records USING (row_no)
    WHERE customer_id IS NOT NULL AND value IS NOT NULL
        AND field IN ('occupation', 'credit_mix', 'payment_of_min_amount', 'payment_behaviour')
    GROUP BY 1, 2, 3
    QUALIFY rank() OVER (PARTITION BY customer_id, field ORDER BY n DESC) = 1
)
SELECT *, count(*) OVER tied AS n_modes, row_number() OVER (tied ORDER BY mode_value) = 1 AS is_smallest
FROM modes
WINDOW tied AS (PARTITION BY customer_id, field)
