SELECT request_id, pos, node_id, seq, CASE WHEN seq IS NOT NULL THEN coalesce(value_text, '') END AS value_text,
    CASE WHEN seq IS NOT NULL THEN coalesce(value_type, '') END AS value_type, status_code AS status, source_iso,
    server_iso
FROM (SELECT *, unnest(node_ids) AS node_id, generate_subscripts(node_ids, 1)::INT - 1 AS pos
    FROM client_requests WHERE request_kind = 'read') r
LEFT JOIN bus_points p ON p.system_type = coalesce(r.system_type, 'Opc') AND p.system_name = r.system_name
    AND p.nodeid = r.node_id AND p.recv_time <= r.request_time
QUALIFY row_number() OVER (PARTITION BY request_id, pos ORDER BY seq DESC) = 1
