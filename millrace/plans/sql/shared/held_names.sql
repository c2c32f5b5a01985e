-- The subscribes that no later event of their client has ended; the first of them began the holding.
SELECT topic_name, client_id, min(seq) AS since_seq, make_timestamp(epoch_us(arg_min(event_time, seq))) AS since_time
FROM subscription_events s
WHERE event_kind = 'subscribe' AND topic_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM subscription_events e WHERE e.client_id = s.client_id AND e.seq > s.seq
        AND (e.event_kind = 'disconnect' OR e.event_kind = 'unsubscribe' AND e.topic_name = s.topic_name))
GROUP BY ALL
