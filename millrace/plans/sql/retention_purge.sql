SELECT sys, date_trunc('month', sourcetime)::DATE AS source_month, cutoff,
    count(*) FILTER (cutoff IS NULL OR sourcetime >= cutoff) AS kept_rows,
    count(*) FILTER (sourcetime < cutoff) AS purged_rows,
    min(sourcetime) FILTER (cutoff IS NULL OR sourcetime >= cutoff) AS oldest_kept
FROM (
    SELECT *, max(sourcetime) OVER (PARTITION BY sys)
        - to_seconds((SELECT max(keep_seconds) FROM drivers WHERE system_name = sys AND keep_seconds >= 0)) AS cutoff
    FROM history_rows
)
GROUP BY ALL
