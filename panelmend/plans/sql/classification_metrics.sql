WITH counted AS (SELECT *, '' AS segment FROM {{counted_scores}})
SELECT scorer, n, accuracy, macro_precision, macro_recall, macro_f1 FROM {{segment_metrics}}
