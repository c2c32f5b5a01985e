SELECT logger_id, topic_name, seq, pos,
    CASE WHEN target IS NULL THEN concat_ws('/', nullif(destination, ''), system_name, address)
        WHEN target[-1] NOT IN ('#', '+') THEN target
        WHEN topic_path[-1] NOT IN ('#', '+') THEN target[:-2]
        WHEN starts_with(address, topic_path[:-2]) THEN target[:-2] || address[length(topic_path):]
        ELSE target[:-2] || address END AS out_topic,
    value_text AS payload
FROM (SELECT *, array_to_string(browse_path, '/') AS address FROM sparkplug_metrics)
JOIN topic_matches USING (system_name, topic) JOIN json_rules USING (system_name, topic_name)
WHERE logger_kind = 'Mqtt' AND format = 'raw' AND NOT bulk AND value_text IS NOT NULL AND source_us >= 1000000
