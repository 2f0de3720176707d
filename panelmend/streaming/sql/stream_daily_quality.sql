WITH raw AS (SELECT DISTINCT * EXCLUDE (sent_at, month_name, full_name, ssn) FROM credit_feed),
fractional AS {{parsed_raw}},
present AS (SELECT feed_no, list_count([*COLUMNS(* EXCLUDE (feed_no))]) AS n_present FROM raw),
valid AS (
    SELECT feed_no, list_count([*COLUMNS(* EXCLUDE (feed_no))]) AS n_valid
    FROM (SELECT feed_no, COLUMNS(* EXCLUDE (feed_no))::VARCHAR FROM {{whole_counts}})
), messages AS (
    SELECT feed_no, customer_id, coalesce(strftime(sent_at, '%Y-%m-%d'), 'unknown') AS sent_day, count(*) AS n_copies
    FROM credit_feed
    GROUP BY ALL
)
SELECT sent_day, sum(n_copies)::BIGINT AS n_delivered, count(*) AS n_records,
    count(*) FILTER (customer_id IS NULL) AS n_no_customer, sum(25 - n_present)::BIGINT AS n_null_cells,
    sum(n_present - n_valid)::BIGINT AS n_invalid_cells, count(*) FILTER (n_valid < n_present) AS n_dirty_records
FROM messages JOIN present USING (feed_no) JOIN valid USING (feed_no)
GROUP BY ALL
