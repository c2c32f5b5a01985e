WITH effects AS (
    SELECT e.seq, n.topic_name, e.event_time, e.client_id, (e.event_kind = 'subscribe')::INT AS holds
    FROM subscription_events e
    JOIN (SELECT DISTINCT client_id, topic_name FROM subscription_events JOIN parsed_names USING (topic_name)
        WHERE system_type IN ('Opc', 'Plc', 'Mqtt')) n USING (client_id)
    WHERE e.event_kind = 'disconnect' OR e.event_kind IN ('subscribe', 'unsubscribe') AND e.topic_name = n.topic_name
), steps AS (
    SELECT *, holds - lag(holds, 1, 0) OVER (PARTITION BY client_id, topic_name ORDER BY seq) AS step FROM effects
)
SELECT seq, topic_name, make_timestamp(epoch_us(event_time)) AS event_time, client_id,
    CASE step WHEN 1 THEN 'subscribe' ELSE 'unsubscribe' END AS device_action
FROM steps WHERE step != 0
QUALIFY sum(step) OVER (PARTITION BY topic_name ORDER BY seq) = holds
