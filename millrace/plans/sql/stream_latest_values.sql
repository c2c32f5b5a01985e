SELECT system_name, nodeid, seq, value_type, value_text, status_code AS status, source_us, server_us
FROM bus_points WHERE value_text IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY system_name, nodeid)
