SELECT request_id, logger_id, nodeid AS series, epoch_us(sourcetime) AS source_us, coalesce(status, '') AS status,
    server_us, numericvalue AS value_number, CASE WHEN numericvalue IS NULL THEN stringvalue END AS value_text
FROM history_calls JOIN (
    SELECT * FROM (
        SELECT logger_id, h.* FROM history_rows h JOIN live_loggers ON logger_kind = 'Jdbc'
        UNION ALL BY NAME
        SELECT logger_id, h.* EXCLUDE (value_text)
        FROM history_points h JOIN (SELECT logger_id, seq FROM received_points WHERE logger_kind = 'Jdbc') USING (seq)
    )
    QUALIFY row_number() OVER (PARTITION BY logger_id, sys, nodeid, sourcetime ORDER BY seq NULLS FIRST) = 1
) USING (logger_id)
WHERE sys = system_name AND address = node AND epoch_us(sourcetime) BETWEEN from_ms * 1000 AND to_ms * 1000
UNION ALL
SELECT request_id, logger_id, tag, time_ms * 1000, status, NULL, field_value, field_text
FROM history_calls JOIN influx_points USING (logger_id)
WHERE measurement = system_name AND address = node AND time_ms BETWEEN from_ms AND to_ms
UNION ALL
SELECT request_id, logger_id, device, time_ms * 1000, status, epoch_us(server_iso::TIMESTAMP), NULL, value_text
FROM (SELECT *, coalesce(destination, 'root.gateway') || '.' || system_name || '.' AS head,
    '.' || regexp_replace(node, '[/;:.= -]', '_', 'g') AS tail FROM history_calls)
JOIN iotdb_records USING (logger_id)
WHERE time_ms BETWEEN from_ms AND to_ms AND starts_with(device, head) AND ends_with(device[length(head) + 1:], tail)
