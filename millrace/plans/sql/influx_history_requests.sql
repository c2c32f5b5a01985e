SELECT request_id, tag, status, time_ms, field_value AS value_number, field_text AS value_text
FROM history_calls JOIN influx_points USING (logger_id)
WHERE measurement = system_name AND address = node AND time_ms BETWEEN from_ms AND to_ms
