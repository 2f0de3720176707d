SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) AS "\0"
FROM (SELECT * EXCLUDE (row_no) FROM {{clean_credit_records}})
