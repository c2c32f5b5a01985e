SELECT request_id, p.system_type, p.system_name, topic_node, address, payload AS value_text,
    epoch_us(coalesce(r.server_time, request_time)) AS server_us
FROM client_requests r JOIN served_points p ON full_name = r.topic AND recv_time <= request_time
WHERE request_kind = 'changed'
QUALIFY seq = max(seq) OVER (PARTITION BY request_id) AND r.server_time IS DISTINCT FROM p.server_time
