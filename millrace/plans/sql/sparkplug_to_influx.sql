SELECT logger_id, coalesce(nullif(destination, ''), system_name) AS measurement,
    array_to_string(browse_path, '/') AS tag,
    source_us // 1000 AS time_ms, number AS field_value, CASE WHEN number IS NULL THEN value_text END AS field_text
FROM sparkplug_metrics JOIN topic_matches USING (system_name, topic) JOIN json_rules USING (system_name, topic_name)
LEFT JOIN text_numbers ON text = value_text
WHERE logger_kind = 'InfluxDB' AND value_text IS NOT NULL AND source_us >= 1000000
QUALIFY row_number() OVER (PARTITION BY logger_id, measurement, tag, time_ms ORDER BY seq DESC, pos DESC) = 1
