SELECT sys, nodeid, date_trunc('hour', sourcetime) AS hour_start, count(*) AS samples, min(numericvalue) AS min_value,
    max(numericvalue) AS max_value, avg(numericvalue) AS mean_value, arg_min(numericvalue, sourcetime) AS open_value,
    arg_max(numericvalue, sourcetime) AS close_value, count(*) FILTER (status NOT IN ('', 'Good')) AS not_good
FROM history_rows WHERE isfinite(numericvalue) GROUP BY ALL
