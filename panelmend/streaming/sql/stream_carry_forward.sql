WITH raw AS (SELECT * FROM credit_records UNION ALL BY NAME SELECT DISTINCT * FROM credit_feed)
SELECT feed_no, customer_id,
    if(customer_id IS NULL, NULL, last_value(occupation IGNORE NULLS) OVER so_far) AS occupation,
    if(customer_id IS NULL, NULL, last_value(credit_mix IGNORE NULLS) OVER so_far) AS credit_mix,
    if(customer_id IS NULL, NULL, last_value(monthly_inhand_salary IGNORE NULLS) OVER so_far) AS monthly_inhand_salary
FROM {{parsed_raw}}
WINDOW so_far AS (PARTITION BY customer_id ORDER BY row_no NULLS LAST, sent_at NULLS FIRST, feed_no)
QUALIFY feed_no IS NOT NULL
