SELECT client_id, seq, system_name, topic_node AS node_id, coalesce(value_text, '') AS value_text,
    coalesce(value_type, '') AS value_type, status_code AS status, source_iso, server_iso
FROM bus_points JOIN held_names USING (topic_name) WHERE topic_type = 'Node'
