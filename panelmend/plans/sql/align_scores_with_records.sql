WITH counts AS (
    SELECT row_no, count(*) AS n FROM outside_scores WHERE row_no IS NOT NULL GROUP BY ALL
), newest AS {{newest_scores}}
SELECT row_no,
    CASE WHEN record.row_no IS NULL THEN 'scores' WHEN n IS NULL THEN 'records' ELSE 'both' END AS found_in,
    id, credit_score, coalesce(n, 0) AS n_scores, predicted_a, predicted_b
FROM credit_records AS record
FULL JOIN counts USING (row_no)
LEFT JOIN (SELECT row_no, predicted AS predicted_a FROM newest WHERE scorer = 'scorecard_a') USING (row_no)
LEFT JOIN (SELECT row_no, predicted AS predicted_b FROM newest WHERE scorer = 'scorecard_b') USING (row_no)
