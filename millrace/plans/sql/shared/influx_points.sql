-- What each InfluxDB logger stores.
SELECT logger_id, coalesce(nullif(destination, ''), system_name) AS measurement, p.address AS tag,
    topic_node AS address,
    status_code AS status, source_ms AS time_ms, number AS field_value,
    CASE WHEN number IS NULL THEN value_text END AS field_text
FROM received_points p WHERE loggable AND logger_kind = 'InfluxDB'
QUALIFY seq = max(seq) OVER (PARTITION BY logger_id, measurement, p.address, topic_node, status_code, source_ms)
