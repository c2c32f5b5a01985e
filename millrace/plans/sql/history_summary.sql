SELECT sys, count(*) AS history_rows, count(DISTINCT nodeid) AS series, min(sourcetime) AS first_time,
    max(sourcetime) AS last_time, count(numericvalue) AS numeric_rows,
    count(stringvalue) FILTER (numericvalue IS NULL) AS text_rows
FROM history_rows GROUP BY sys
