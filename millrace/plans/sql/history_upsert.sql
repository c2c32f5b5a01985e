SELECT * EXCLUDE (seq), date_trunc('month', sourcetime)::DATE AS source_month,
    CASE WHEN seq IS NULL THEN 'stored'
        WHEN bool_or(seq IS NULL) OVER (PARTITION BY sys, nodeid, sourcetime) THEN 'updated' ELSE 'inserted' END
            AS origin
FROM (SELECT * FROM history_rows UNION ALL BY NAME SELECT * EXCLUDE (value_text) FROM history_points)
QUALIFY row_number() OVER (PARTITION BY sys, nodeid, sourcetime ORDER BY seq DESC NULLS LAST) = 1
