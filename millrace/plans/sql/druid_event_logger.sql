SELECT logger_id, seq, system_name, address, status_code AS status, source_ms AS time_ms, number AS value_number,
    value_text
FROM received_points WHERE loggable AND logger_kind = 'Imply'
