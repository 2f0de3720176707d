WITH raw AS (
    SELECT *, '' AS data_set, row_number() OVER (ORDER BY row_no NULLS LAST, feed_no) AS place
    FROM {{merge_feed_into_records}}
)
SELECT * EXCLUDE (data_set, place) FROM {{cleaned_raw}}
