-- Every topic name in use, taken apart.
SELECT topic_name, system_type,
    CASE WHEN device THEN pieces['system'] ELSE '' END AS system_name,
    CASE WHEN system_type = 'Unknown' THEN 'Unknown' WHEN device AND is_node THEN 'Node' ELSE 'Path' END AS topic_type,
    CASE WHEN NOT device THEN topic_name WHEN is_node THEN '' ELSE pieces['rest'] END AS topic_path,
    CASE WHEN NOT (device AND is_node) THEN ''
        WHEN system_type = 'Opc' THEN regexp_replace(pieces['rest'], '^(\d+)/', 'ns=\1;s=') ELSE pieces['rest'] END
            AS topic_node,
    CASE WHEN device AND lower(pieces['format']) = ':value' THEN 'Value' ELSE 'Json' END AS data_format
FROM (
    SELECT topic_name,
        regexp_extract(topic_name, '(?is)^(opc|plc|mqtt)/(\w+)/(node|path)(:json|:pretty|:value|)/(.*)$',
            ['word', 'system', 'kind', 'format', 'rest']) AS pieces,
        lower(pieces['kind']) = 'node' AS is_node,
        CASE WHEN lower(pieces['word']) = 'opc' AND (is_node OR contains(pieces['rest'], '/')) THEN 'Opc'
            WHEN lower(pieces['word']) = 'plc' AND is_node THEN 'Plc'
            WHEN lower(pieces['word']) = 'mqtt' AND NOT is_node THEN 'Mqtt'
            WHEN topic_name ILIKE '$sys/%' THEN 'Sys' ELSE 'Unknown' END AS system_type,
        system_type IN ('Opc', 'Plc', 'Mqtt') AS device
    FROM (SELECT topic AS topic_name FROM logging_rules UNION SELECT topic_name FROM subscription_events)
    WHERE topic_name IS NOT NULL
)
