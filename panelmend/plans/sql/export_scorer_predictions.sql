SELECT scorer, nullif(id, '') AS id, predicted AS credit_score FROM {{newest_scores}} JOIN credit_records USING (row_no)
