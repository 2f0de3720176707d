WITH numbered AS (
    SELECT event_id, user_id, if(isfinite(value), value, NULL) AS x,
        row_number() OVER (ORDER BY ts NULLS LAST, event_id, if(isfinite(value), value, NULL) NULLS LAST) AS place
    FROM events
), centred AS (
    SELECT *, x - (quantile_disc(x, 0.5) OVER person - quantile_disc(-x, 0.5) OVER person) / 2 AS gap
    FROM numbered
    WHERE user_id IS NOT NULL
    WINDOW person AS (PARTITION BY user_id)
), spread AS (
    SELECT *, (quantile_disc(abs(gap), 0.5) OVER person - quantile_disc(-abs(gap), 0.5) OVER person) / 2 AS mad
    FROM centred
    WINDOW person AS (PARTITION BY user_id)
), checked AS (
    SELECT *, CASE
        WHEN x IS NULL THEN 'missing'
        WHEN gap = 0 THEN 'kept'
        WHEN scale = 0 OR abs(gap / scale) > 2 THEN 'outlier'
        ELSE 'kept'
    END AS status
    FROM (SELECT *, if(mad > 0, mad, max(mad) OVER ()) AS scale FROM spread)
)
SELECT event_id, user_id, status, coalesce(
    last_value(if(status = 'kept', x, NULL) IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY place),
    last_value(if(status = 'kept', x, NULL) IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY place DESC)
) AS repaired
FROM checked
UNION ALL
SELECT event_id, user_id, 'no_user', NULL FROM events WHERE user_id IS NULL
