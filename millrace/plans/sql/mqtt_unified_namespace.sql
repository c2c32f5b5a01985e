SELECT logger_id, seq,
    CASE WHEN target IS NULL THEN concat_ws('/', nullif(destination, ''), system_name, address)
        WHEN target[-1] NOT IN ('#', '+') THEN target
        WHEN NOT (topic_path[-1] = '+' OR topic_path[-1] = '#' AND len(path) > 0) THEN target[:-2] || topic_node
        WHEN starts_with(address, topic_path[:-2]) THEN target[:-2] || address[length(topic_path):]
        ELSE target[:-2] || address END AS out_topic,
    value_text
FROM received_points WHERE loggable AND logger_kind = 'Mqtt' AND NOT bulk AND format IN ('raw', 'json', 'jsonsimple')
