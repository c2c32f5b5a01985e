SELECT sys, nodeid, midnight::DATE AS source_day, sum(held_us)::BIGINT AS covered_us,
    sum(numericvalue * held_us) / sum(held_us) AS weighted_mean
FROM (
    SELECT *, epoch_us(least(held_until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(sourcetime, midnight))
        AS held_us
    FROM (
        SELECT *, unnest(range(date_trunc('day', sourcetime), held_until, INTERVAL 1 DAY)) AS midnight
        FROM (SELECT *, lead(sourcetime) OVER (PARTITION BY sys, nodeid ORDER BY sourcetime) AS held_until
            FROM history_rows)
        WHERE isfinite(numericvalue)
    )
)
GROUP BY ALL
