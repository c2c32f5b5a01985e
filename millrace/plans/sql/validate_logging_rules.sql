SELECT rule_id, r.logger_id, n.system_type, n.system_name,
    CASE WHEN l.logger_id IS NULL THEN 'no_logger' WHEN NOT l.enabled THEN 'logger_disabled'
        WHEN topic IS NULL THEN 'no_topic' WHEN n.topic_name IS NULL THEN 'bad_topic'
        WHEN data_format = 'Value' THEN 'value_format' WHEN d.system_name IS NULL THEN 'no_driver'
        WHEN NOT d.enabled THEN 'driver_disabled'
        WHEN row_number() OVER (PARTITION BY r.logger_id, topic ORDER BY rule_id) > 1 THEN 'duplicate'
        ELSE 'active' END AS verdict
FROM logging_rules r LEFT JOIN loggers l ON l.logger_id = r.logger_id
LEFT JOIN parsed_names n ON n.topic_name = r.topic AND n.system_type IN ('Opc', 'Plc', 'Mqtt')
LEFT JOIN drivers d ON d.system_type = n.system_type AND d.system_name = n.system_name
