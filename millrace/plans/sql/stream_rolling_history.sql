SELECT sys, nodeid, sourcetime, * EXCLUDE (sys, nodeid, sourcetime, seq),
    date_trunc('month', sourcetime)::DATE AS source_month
FROM (SELECT * FROM history_rows UNION ALL BY NAME SELECT * EXCLUDE (value_text) FROM history_points)
QUALIFY row_number() OVER (PARTITION BY sys, nodeid, sourcetime ORDER BY seq DESC NULLS LAST) = 1
    AND (sourcetime < max(sourcetime) OVER (PARTITION BY sys)
        - to_seconds((SELECT max(keep_seconds) FROM drivers WHERE system_name = sys AND keep_seconds >= 0))) IS NOT TRUE
