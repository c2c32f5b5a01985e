SELECT logger_id, CASE system_type WHEN 'Opc' THEN 'OpcUaNode' ELSE 'MqttValue' END AS label, system_name,
    CASE system_type WHEN 'Opc' THEN topic_node ELSE address END AS node_id,
    CASE system_type WHEN 'Opc' THEN '' ELSE coalesce(items[-1], '') END AS node_name,
    value_text, value_type, status_code AS status, source_iso, server_iso
FROM received_points WHERE loggable AND logger_kind = 'Neo4j' AND system_type IN ('Opc', 'Mqtt')
QUALIFY seq = max(seq) OVER (PARTITION BY logger_id, label, system_name, node_id, node_name)
