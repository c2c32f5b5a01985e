SELECT request_id, nodeid, sourcetime, server_us, numericvalue AS value_number,
    CASE WHEN numericvalue IS NULL THEN stringvalue END AS value_text,
    CASE WHEN numericvalue IS NOT NULL THEN 'Double' WHEN stringvalue IS NOT NULL THEN 'String' ELSE '' END
        AS data_type, status
FROM history_calls JOIN history_rows ON sys = system_name AND address = node
WHERE logger_kind = 'Jdbc' AND epoch_us(sourcetime) BETWEEN from_ms * 1000 AND to_ms * 1000
