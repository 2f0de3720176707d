WITH cleaned AS {{clean_credit_records}},
mix AS (
    SELECT feature, category, count(*) FILTER (credit_score = 'Good') AS n_good,
        count(*) FILTER (credit_score = 'Poor') AS n_poor, count(*) FILTER (credit_score = 'Standard') AS n_standard,
        count(*) - n_good - n_poor - n_standard AS n_unlabelled, nullif(greatest(n_good, n_poor, n_standard), 0) AS top
    FROM {{feature_cells}}
    GROUP BY feature, category
)
SELECT * EXCLUDE (top),
    CASE top WHEN n_good THEN 'Good' WHEN n_poor THEN 'Poor' WHEN n_standard THEN 'Standard' END AS top_label,
    top / (n_good + n_poor + n_standard) AS top_share
FROM mix
