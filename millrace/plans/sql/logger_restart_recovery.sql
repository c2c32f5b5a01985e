SELECT logger_id, h.* EXCLUDE (seq, value_text)
FROM history_points h JOIN (SELECT logger_id, seq FROM received_points WHERE logger_kind = 'Jdbc') USING (seq)
QUALIFY seq = min(seq) OVER (PARTITION BY logger_id, sys, nodeid, sourcetime)
