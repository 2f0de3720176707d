WITH counted AS (SELECT *, scored_at::DATE AS segment FROM {{counted_scores}} WHERE scored_at IS NOT NULL)
SELECT scorer, segment AS scored_day, n, accuracy, macro_f1, rmse FROM {{segment_metrics}}
