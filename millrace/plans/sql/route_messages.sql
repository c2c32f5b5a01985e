SELECT DISTINCT seq, topic_name, system_name, topic
FROM mqtt_messages JOIN topic_matches USING (system_name, topic)
WHERE topic_name IN (
    SELECT topic FROM logging_rules UNION SELECT topic_name FROM subscription_events WHERE event_kind = 'subscribe')
