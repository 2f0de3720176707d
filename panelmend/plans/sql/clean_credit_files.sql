WITH raw AS (SELECT *, file_name AS data_set, record_no AS place FROM {{load_credit_files}})
SELECT data_set AS file_name, place AS record_no, * EXCLUDE (data_set, place) FROM {{cleaned_raw}}
