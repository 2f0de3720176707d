WITH files AS (
    SELECT file_name, expected, arg_min(fields, record_no) AS header, max(record_no) AS n_records,
        bool_or(unpaired_quote) AS unpaired_quote, max(len(fields)) AS width
    FROM {{split_file_lines}}
    GROUP BY ALL
), checked AS (
    SELECT file_name, n_records, len(header) - (header[1] IN ('', 'Unnamed: 0'))::INT AS n_named,
        list_filter(expected, lambda name: NOT list_contains(header, name)) AS absent,
        CASE
            WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN header IS NULL OR unpaired_quote OR width > len(header) THEN 'unreadable'
        END AS fault
    FROM (SELECT DISTINCT file_name FROM credit_file_lines) LEFT JOIN files USING (file_name)
)
SELECT file_name,
    CASE WHEN fault IS NOT NULL THEN fault WHEN n_named <> 28 THEN 'wrong_count'
        WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'accepted' END AS status,
    if(fault IS NULL, n_named::INT, NULL) AS n_columns,
    if(fault IS NULL, n_records, NULL) AS n_rows,
    if(fault IS NULL, coalesce(array_to_string(absent, ', '), ''), NULL) AS missing
FROM checked
