WITH months AS (
    SELECT customer_id, if(month_no <= 8, month_no, NULL) AS valid_month,
        max(if(month_no <= 8, month_no, NULL)) OVER (
            PARTITION BY customer_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
    FROM {{record_months}}
    WHERE customer_id IS NOT NULL
), customers AS (
    SELECT customer_id, count(*) AS n_rows, count(valid_month) AS n_valid,
        count(DISTINCT valid_month)::INT AS n_months, count(*) FILTER (valid_month < latest_before) AS n_late,
        list(DISTINCT coalesce(valid_month, 0)) AS present
    FROM months
    GROUP BY ALL
)
SELECT customer_id, n_rows, n_rows - n_valid AS n_bad_month, n_months, n_valid - n_months AS n_repeats, n_late,
    coalesce(array_to_string(list_filter(range(1, 9), lambda m: NOT list_contains(present, m)), ','), '')
        AS missing_months,
    n_rows = 8 AND n_months = 8 AND n_late = 0 AS is_regular
FROM customers
