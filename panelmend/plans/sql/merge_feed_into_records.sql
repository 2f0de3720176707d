WITH messages AS {{current_messages}},
records AS (
    SELECT min(row_no) OVER (PARTITION BY id) AS first_row_no, * EXCLUDE (row_no)
    FROM credit_records
    WHERE id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
)
SELECT if(first_row_no IS NULL, 'inserted', 'updated') AS action, first_row_no AS row_no, messages.* EXCLUDE (sent_at)
FROM messages LEFT JOIN records USING (id)
UNION ALL
SELECT 'kept', first_row_no, NULL, * EXCLUDE (first_row_no) FROM records ANTI JOIN messages USING (id)
