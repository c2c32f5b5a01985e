SELECT system_name, topic_path, count(DISTINCT n.topic_name) AS names_ever, count(DISTINCT h.topic_name) AS names_held,
    count(DISTINCT client_id) AS client_count, count(client_id) = 0 AS releasable
FROM parsed_names n LEFT JOIN held_names h ON h.topic_name = n.topic_name
WHERE system_type = 'Mqtt' AND n.topic_name IN (SELECT topic_name FROM subscription_events
    WHERE event_kind = 'subscribe')
GROUP BY ALL
