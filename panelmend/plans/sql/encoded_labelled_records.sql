-- The model input of every labelled record, whichever side of the random split it falls on.
WITH vocabulary AS {{category_vocabulary}}, cleaned AS {{clean_credit_records}}
SELECT row_no, id, (SELECT count(*) FROM vocabulary)::INT AS n_features,
    list(feature_index ORDER BY feature_index) AS active_features,
    list_position(['Good', 'Poor', 'Standard'], credit_score) - 1 AS label_index,
    [credit_score = 'Good', credit_score = 'Poor', credit_score = 'Standard']::INT[] AS target
FROM {{feature_cells}} JOIN vocabulary USING (feature, category)
WHERE credit_score IN ('Good', 'Poor', 'Standard')
GROUP BY row_no, id, credit_score
