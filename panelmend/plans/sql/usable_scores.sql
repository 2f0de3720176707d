SELECT *, greatest(p_good, p_poor, p_standard) AS confidence,
    CASE confidence WHEN p_good THEN 'Good' WHEN p_poor THEN 'Poor' ELSE 'Standard' END AS predicted
FROM outside_scores
WHERE p_good BETWEEN 0 AND 1 AND p_poor BETWEEN 0 AND 1 AND p_standard BETWEEN 0 AND 1
    AND NOT isnan(p_good + p_poor + p_standard)
