SELECT scorer, row_no, scored_at, credit_score AS actual, predicted,
    (p_good - (actual = 'Good')::INT) ** 2 + (p_poor - (actual = 'Poor')::INT) ** 2
        + (p_standard - (actual = 'Standard')::INT) ** 2 AS squared_error
FROM {{usable_scores}} JOIN credit_records USING (row_no)
WHERE credit_score IN ('Good', 'Poor', 'Standard')
