WITH intervals AS (
    SELECT sys, nodeid, sourcetime AS gap_start, lead(sourcetime) OVER (PARTITION BY sys, nodeid ORDER BY sourcetime)
        AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM history_rows QUALIFY gap_end IS NOT NULL
)
SELECT * FROM intervals
JOIN (SELECT sys, nodeid, list_sort(list(gap_us))[(count(*) + 1) // 2] AS usual_us FROM intervals GROUP BY ALL
    HAVING count(*) >= 10)
    USING (sys, nodeid)
WHERE gap_us > 5 * usual_us
