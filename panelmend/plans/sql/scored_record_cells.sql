WITH raw AS {{records_in_order}}, parsed AS {{parsed_raw}}
SELECT * FROM {{scored_cells}}
