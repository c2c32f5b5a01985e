SELECT sys, nodeid, count(*) AS expected, count(*) FILTER (absent) AS missing,
    count(*) FILTER (NOT absent AND same) AS matching,
    count(*) FILTER (NOT absent AND NOT same) AS differing, min(sourcetime) FILTER (absent) AS first_missing
FROM (
    SELECT sys, nodeid, sourcetime, h.server_us IS NULL AS absent,
        p.numericvalue IS NOT DISTINCT FROM h.numericvalue AND p.stringvalue IS NOT DISTINCT FROM h.stringvalue
            AND p.status IS NOT DISTINCT FROM h.status AS same
    FROM history_points p LEFT JOIN history_rows h USING (sys, nodeid, sourcetime)
    QUALIFY seq = min(seq) OVER (PARTITION BY sys, nodeid, sourcetime)
)
GROUP BY ALL
