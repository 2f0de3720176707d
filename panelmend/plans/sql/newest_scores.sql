SELECT scorer, row_no, predicted
FROM {{usable_scores}}
QUALIFY row_number() OVER (PARTITION BY scorer, row_no ORDER BY scored_at DESC NULLS LAST, score_no DESC) = 1
