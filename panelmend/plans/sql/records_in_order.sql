SELECT *, '' AS data_set, row_no AS place FROM credit_records
