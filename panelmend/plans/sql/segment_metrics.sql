-- Summary metrics per scorer and segment of the scores in `counted`.
SELECT *
FROM (
    SELECT scorer, segment, count(*) AS n, avg((actual = predicted)::INT) AS accuracy,
        sqrt(sum(squared_error) / (3 * count(*))) AS rmse
    FROM counted
    GROUP BY ALL
) JOIN (
    SELECT scorer, segment, avg(class_precision) AS macro_precision, avg(class_recall) AS macro_recall,
        avg(class_f1) AS macro_f1
    FROM {{segment_class_metrics}}
    GROUP BY ALL
) USING (scorer, segment)
