SELECT scorer, count(*) AS n, sqrt(sum(squared_error) / (3 * count(*))) AS rmse FROM {{counted_scores}} GROUP BY ALL
