SELECT sys, nodeid, sourcetime::DATE AS source_day,
    sum(CASE WHEN numericvalue < earlier THEN numericvalue ELSE numericvalue - earlier END) AS amount,
    count(*) AS increments, count(*) FILTER (numericvalue < earlier) AS resets
FROM (
    SELECT *, lag(numericvalue) OVER (PARTITION BY sys, nodeid ORDER BY sourcetime) AS earlier
    FROM history_rows SEMI JOIN (SELECT sys, nodeid FROM history_rows WHERE address ILIKE '%count') USING (sys, nodeid)
    WHERE isfinite(numericvalue)
)
WHERE earlier IS NOT NULL GROUP BY ALL
