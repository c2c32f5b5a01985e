SELECT seq, system_name, node_id, make_timestamp(start_us) AS interval_start, count(*) OVER slot AS readings,
    value_text, status_number
FROM (SELECT *, recv_us - CASE WHEN sampling_ms > 0 THEN recv_us % (sampling_ms * 1000::BIGINT) ELSE 0 END AS start_us
    FROM watched_readings)
WINDOW slot AS (PARTITION BY system_name, node_id, CASE WHEN sampling_ms > 0 THEN start_us ELSE seq END)
QUALIFY seq = max(seq) OVER slot
