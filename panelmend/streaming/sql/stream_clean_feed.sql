WITH raw AS (
    SELECT *, '' AS data_set, row_number() OVER (ORDER BY sent_at NULLS FIRST, feed_no) AS place
    FROM {{current_messages}}
)
SELECT feed_no, cleaned.* EXCLUDE (data_set, place) FROM {{cleaned_raw}} AS cleaned JOIN raw USING (place)
