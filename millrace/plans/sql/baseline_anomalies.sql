SELECT seq, system_name, nodeid, number AS value_number, center, spread,
    (number - center) / (1.4826::DOUBLE * spread) AS score, abs(score) > 3.5 AS anomalous
FROM bus_points JOIN (
    SELECT sys AS system_name, nodeid, center, median(abs(numericvalue - center)) AS spread
    FROM (
        SELECT *, median(numericvalue) OVER (PARTITION BY sys, nodeid) AS center FROM history_rows
        WHERE sourcetime < TIMESTAMP '2025-03-31 23:00:00' AND isfinite(numericvalue)
            AND coalesce(status, '') IN ('', 'Good')
    )
    GROUP BY ALL HAVING count(*) >= 20 AND spread > 0
) USING (system_name, nodeid)
WHERE isfinite(number)
