-- Class metrics per scorer and segment of the scores in `counted`.
WITH classes AS (SELECT DISTINCT scorer, segment, unnest([actual, predicted]) AS label FROM counted)
SELECT scorer, segment, label, count(*) FILTER (actual = label) AS n_actual,
    count(*) FILTER (predicted = label) AS n_predicted,
    count(*) FILTER (actual = label AND predicted = label) AS n_correct,
    if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
    if(n_actual = 0, 0, n_correct / n_actual) AS class_recall,
    2 * n_correct / (n_actual + n_predicted) AS class_f1
FROM counted JOIN classes USING (scorer, segment)
GROUP BY scorer, segment, label
