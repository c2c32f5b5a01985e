-- The named metrics of readable Sparkplug messages.
SELECT seq, pos, system_name, topic, m.value_type, m.value_text,
    list_append([replace(level, chr(1), '/') FOR level IN string_split(replace(topic, '\/', chr(1)), '/')],
        m.metric_name)
        AS browse_path,
    coalesce(m.time_ms * 1000, epoch_us(recv_time)) AS source_us
FROM (
    SELECT *, unnest(metrics) AS m, generate_subscripts(metrics, 1)::INT - 1 AS pos
    FROM (SELECT DISTINCT * FROM mqtt_messages)
    WHERE system_name IN (SELECT system_name FROM drivers
            WHERE system_type = 'Mqtt' AND enabled IS NOT FALSE AND lower(payload_format) = 'sparkplugb')
        AND [x FOR x IN metrics
            IF x.metric_name IS NOT NULL AND x.time_ms NOT BETWEEN -62135596800000 AND 253402300799999] = []
)
WHERE m.metric_name IS NOT NULL
