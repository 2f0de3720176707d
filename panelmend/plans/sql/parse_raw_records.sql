WITH raw AS (SELECT * FROM credit_records), fractional AS {{parsed_raw}}
SELECT * EXCLUDE (month_name, full_name, ssn) FROM {{whole_counts}}
