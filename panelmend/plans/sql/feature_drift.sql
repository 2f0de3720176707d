WITH stored AS (SELECT feature, category, n FROM {{category_vocabulary}}),
arrived AS (SELECT feature, category, count(*) AS n FROM {{encode_new_records}} GROUP BY feature, category),
shares AS (
    SELECT feature, stored.n IS NULL AS is_unseen,
        coalesce(stored.n, 0) / sum(stored.n) OVER (PARTITION BY feature) AS old_share,
        coalesce(arrived.n, 0) / sum(arrived.n) OVER (PARTITION BY feature) AS new_share
    FROM stored FULL JOIN arrived USING (feature, category)
),
floored AS (
    SELECT *, if(old_share < 1e-4, 1e-4, old_share) AS p, if(new_share < 1e-4, 1e-4, new_share) AS q FROM shares
)
SELECT feature, count(*) FILTER (is_unseen) AS n_unseen_categories, sum(is_unseen::INT * new_share) AS unseen_share,
    sum((q - p) * ln(q / p)) AS stability_index
FROM floored
GROUP BY feature
