-- Each relational logger's own table, with the default database types and names.
SELECT logger_id, CASE logger_id WHEN 'sql_main' THEN 'plant_history' ELSE logger_id END AS table_name,
    h.* EXCLUDE (seq, value_text)
FROM history_points h JOIN (SELECT logger_id, seq FROM received_points WHERE logger_kind = 'Jdbc') USING (seq)
WINDOW rivals AS (PARTITION BY logger_id, sys, nodeid, sourcetime)
QUALIFY seq = CASE logger_id WHEN 'sql_main' THEN max(seq) OVER rivals ELSE min(seq) OVER rivals END
