SELECT sys, nodeid, sourcetime, count(*) AS points, min(seq) AS first_seq, max(seq) AS last_seq,
    count(DISTINCT value_text) AS distinct_values, bool_or(h.server_us IS NOT NULL) AS already_stored
FROM history_points LEFT JOIN history_rows h USING (sys, nodeid, sourcetime)
GROUP BY ALL HAVING points > 1 OR already_stored
