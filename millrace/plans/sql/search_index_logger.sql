SELECT logger_id, seq, coalesce(destination, 'gateway') || strftime(make_timestamp(recv_us), '-%Y-%m') AS index_name,
    topic_name, system_type, system_name, topic_type, topic_path, topic_node, address, value_text,
    CASE WHEN isfinite(number) THEN number END AS value_number, status_code AS status, source_ms, server_ms
FROM received_points WHERE loggable AND logger_kind = 'OpenSearch'
