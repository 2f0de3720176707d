WITH counted AS (SELECT *, '' AS segment FROM {{counted_scores}})
SELECT * EXCLUDE (segment) FROM {{segment_class_metrics}}
