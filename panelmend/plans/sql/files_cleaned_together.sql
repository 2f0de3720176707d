-- All accepted files cleaned as one data set, in the order of their names.
WITH raw AS (
    SELECT *, '' AS data_set, row_number() OVER (ORDER BY file_name, record_no) AS place FROM {{load_credit_files}}
)
SELECT file_name, record_no, cleaned.* EXCLUDE (data_set, place) FROM {{cleaned_raw}} AS cleaned JOIN raw USING (place)
