SELECT logger_id, block_no, coalesce(destination, CASE logger_kind WHEN 'Kafka' THEN 'Gateway' ELSE '' END)
    AS out_topic,
    count(*) AS points, min(seq) AS first_seq, max(seq) AS last_seq,
    CASE WHEN format = 'sparkplugb' THEN (block_no % 256)::INT END AS message_seq
FROM (
    SELECT *, (row_number() OVER (PARTITION BY logger_id ORDER BY seq) - 1) // block AS block_no
    FROM received_points
    WHERE loggable AND logger_kind IN ('Kafka', 'Mqtt') AND bulk AND format IN ('json', 'jsonsimple', 'sparkplugb')
)
GROUP BY ALL
