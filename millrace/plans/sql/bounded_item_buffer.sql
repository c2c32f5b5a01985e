SELECT seq, system_name, node_id, make_timestamp(start_us) AS interval_start, value_text,
    greatest(count(*) OVER (PARTITION BY system_name, node_id, slot) - room, 0) AS discarded
FROM (
    SELECT *, recv_us - CASE WHEN publishing_ms > 0 THEN recv_us % (publishing_ms * 1000::BIGINT) ELSE 0 END
        AS start_us,
        CASE WHEN publishing_ms > 0 THEN start_us ELSE seq END AS slot,
        CASE WHEN buffer_size > 0 THEN buffer_size ELSE 100 END AS room
    FROM watched_readings
)
QUALIFY row_number() OVER (PARTITION BY system_name, node_id,
    slot ORDER BY CASE WHEN discard_oldest THEN -seq ELSE seq END) <= room
