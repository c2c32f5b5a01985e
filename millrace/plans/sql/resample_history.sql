SELECT sys, nodeid, grid_time, numericvalue, stringvalue, status, epoch_us(grid_time) - epoch_us(sourcetime) AS age_us
FROM (SELECT *, unnest(range(date_trunc('hour', sourcetime), sourcetime + INTERVAL 60 MINUTE, INTERVAL 15 MINUTE))
    AS grid_time
    FROM history_rows)
WHERE grid_time >= sourcetime
QUALIFY sourcetime = max(sourcetime) OVER (PARTITION BY sys, nodeid, grid_time)
