-- What each IoTDB logger stores.
SELECT logger_id, device, source_ms AS time_ms, data_type, stored AS value_text, status_code AS status, server_iso
FROM (
    SELECT p.*, CASE WHEN value_type = 'Date' THEN t.ms::VARCHAR ELSE value_text END AS stored,
        array_to_string([coalesce(destination, 'root.gateway'),
            system_name] || [regexp_replace(item, '[/;:.= -]', '_', 'g')
            FOR item IN CASE WHEN system_type = 'Plc' THEN ['node', topic_node] ELSE items END], '.') AS device,
        CASE WHEN value_type IN ('Byte', 'Short', 'Integer') THEN 'INT32' WHEN value_type IN ('Long', 'Date')
            THEN 'INT64'
            WHEN value_type IN ('Float', 'Double', 'Boolean') THEN upper(value_type)
            WHEN value_type IN ('String', 'UUID', 'Object', 'Bytes') THEN 'TEXT' END AS data_type
    FROM received_points p LEFT JOIN text_times t ON t.text = p.value_text
    WHERE loggable AND logger_kind = 'IoTDB' AND system_type IN ('Opc', 'Mqtt', 'Plc')
)
WHERE data_type IS NOT NULL AND stored IS NOT NULL AND NOT (data_type IN ('FLOAT', 'DOUBLE')
    AND coalesce(isnan(number), false))
QUALIFY seq = max(seq) OVER (PARTITION BY logger_id, device, source_ms)
