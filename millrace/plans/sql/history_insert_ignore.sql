SELECT * EXCLUDE (seq, origin), date_trunc('month', sourcetime)::DATE AS source_month, origin
FROM (SELECT *, 'stored' AS origin FROM history_rows
    UNION ALL BY NAME SELECT * EXCLUDE (value_text), 'inserted' AS origin FROM history_points)
QUALIFY row_number() OVER (PARTITION BY sys, nodeid, sourcetime ORDER BY seq NULLS FIRST) = 1
