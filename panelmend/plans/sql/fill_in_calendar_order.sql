WITH salaries AS (
    SELECT row_no, monthly_inhand_salary FROM {{parse_raw_records}}
    WHERE customer_id IS NOT NULL AND monthly_inhand_salary IS NOT NULL
), sources AS (
    SELECT months.*, coalesce(
        last_value(salaries.row_no IGNORE NULLS) OVER (customer ORDER BY month_no NULLS LAST, months.row_no),
        last_value(salaries.row_no IGNORE NULLS) OVER (customer ORDER BY month_no DESC NULLS FIRST, months.row_no DESC)
    ) AS source_row_no
    FROM {{record_months}} AS months LEFT JOIN salaries ON months.row_no = salaries.row_no
    WINDOW customer AS (PARTITION BY customer_id)
)
SELECT sources.row_no, customer_id, month_no, monthly_inhand_salary, source_row_no
FROM sources LEFT JOIN salaries ON source_row_no = salaries.row_no
