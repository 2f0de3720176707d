-- One row per row of `parsed` with a customer and per field with a MAD rule: the value, its spread and its z-score.
WITH cells AS (
    SELECT data_set, place, customer_id,
        unnest(['age', 'num_bank_accounts', 'num_credit_card', 'total_emi_per_month']) AS field,
        unnest([age, num_bank_accounts, num_credit_card, total_emi_per_month]) AS value
    FROM parsed
    WHERE customer_id IS NOT NULL
), medians AS (
    SELECT data_set, customer_id, field,
        (quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2 AS median_value
    FROM cells
    GROUP BY ALL
), spreads AS (
    SELECT data_set, customer_id, field, median_value,
        (quantile_disc(abs(value - median_value), 0.5) - quantile_disc(-abs(value - median_value), 0.5)) / 2 AS mad
    FROM cells JOIN medians USING (data_set, customer_id, field)
    GROUP BY ALL
), scales AS (
    SELECT *, if(mad > 0, mad, max(mad) OVER (PARTITION BY data_set, field)) AS scale FROM spreads
)
SELECT *, CASE
    WHEN value = median_value THEN 0
    WHEN scale > 0 THEN (value - median_value) / scale
    ELSE sign(value - median_value) * 'inf'::DOUBLE
END AS z
FROM cells JOIN scales USING (data_set, customer_id, field)
