WITH counted AS {{counted_scores}},
classes AS (SELECT DISTINCT scorer, unnest([actual, predicted]) AS label FROM counted)
SELECT scorer, actual, predicted, count(row_no) AS n
FROM (SELECT scorer, label AS actual FROM classes)
JOIN (SELECT scorer, label AS predicted FROM classes) USING (scorer)
LEFT JOIN counted USING (scorer, actual, predicted)
GROUP BY ALL
