SELECT system_name, topic, messages, last_recv_time, coalesce(sum(rules), 0)::BIGINT AS rule_count,
    count(logger_id) AS logger_count, count(*) FILTER (rules > 1) AS doubled_loggers
FROM (
    SELECT system_name, topic, count(DISTINCT seq) AS messages,
        make_timestamp(epoch_us(max(recv_time))) AS last_recv_time
    FROM mqtt_messages GROUP BY ALL
)
LEFT JOIN (
    SELECT system_name, topic, logger_id, count(*) AS rules
    FROM topic_matches JOIN json_rules USING (system_name, topic_name) GROUP BY ALL
) USING (system_name, topic)
GROUP BY ALL
