-- Every received broker topic with every MQTT topic name that matches it.
SELECT system_name, topic, topic_name
FROM (SELECT DISTINCT system_name, topic FROM mqtt_messages)
JOIN (SELECT * FROM parsed_names WHERE system_type = 'Mqtt') USING (system_name)
WHERE regexp_full_match(topic, '(?s)' || coalesce(array_to_string(
    [CASE c WHEN '+' THEN '[^/]+' WHEN '#' THEN '.+' ELSE regexp_escape(c) END
        FOR c IN regexp_extract_all(topic_path, '(?s).')], ''), ''))
