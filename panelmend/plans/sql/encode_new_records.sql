WITH vocabulary AS {{category_vocabulary}},
raw AS (SELECT DISTINCT *, '' AS data_set, feed_no AS place FROM credit_feed),
cleaned AS {{cleaned_raw}}
SELECT place AS feed_no, feature, category, feature_index, (SELECT count(*) FROM vocabulary)::INT AS n_features
FROM {{feature_cells}} LEFT JOIN vocabulary USING (feature, category)
