SELECT score_no, score.row_no, score.scorer, predicted, confidence,
    (score.p_good = confidence)::INT + (score.p_poor = confidence)::INT + (score.p_standard = confidence)::INT > 1
        AS is_tie
FROM outside_scores AS score LEFT JOIN {{usable_scores}} USING (score_no)
