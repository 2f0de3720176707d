WITH raw AS {{records_in_order}}
SELECT place AS row_no, * EXCLUDE (data_set, place) FROM {{cleaned_raw}}
