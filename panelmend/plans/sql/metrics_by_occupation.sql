WITH counted AS (
    SELECT *, coalesce(occupation, 'Unknown') AS segment
    FROM {{counted_scores}} JOIN {{repair_occupation_and_mix}} USING (row_no)
)
SELECT scorer, segment AS occupation, n, accuracy, macro_f1, rmse FROM {{segment_metrics}}
