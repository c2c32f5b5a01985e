SELECT logger_id, system_name AS sys, address, source_ms, nodeid, server_ms,
    CASE WHEN isfinite(number) THEN number END AS numericvalue, value_text AS stringvalue, status_code AS status
FROM received_points WHERE loggable AND logger_kind = 'Cassandra'
QUALIFY seq = max(seq) OVER (PARTITION BY logger_id, system_name, address, source_ms)
