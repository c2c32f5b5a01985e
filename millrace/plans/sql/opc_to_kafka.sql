SELECT logger_id, topic_name, address, seq, coalesce(destination, 'Gateway') AS kafka_topic,
    coalesce(key_name, address) AS record_key, value_text, status, source_us // 1000 AS source_ms
FROM json_rules JOIN monitored_nodes USING (topic_name, system_name) JOIN plain_readings USING (system_name, node_id)
WHERE logger_kind = 'Kafka' AND format = 'json' AND NOT bulk
    AND seq IN (SELECT seq FROM changed_readings) AND value_text IS NOT NULL AND source_us >= 1000000
