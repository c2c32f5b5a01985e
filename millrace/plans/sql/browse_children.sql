SELECT request_id, c.node_id, c.node_class, c.browse_name, c.display_name
FROM client_requests r
JOIN all_nodes s ON s.system_name = r.system_name AND s.node_id = coalesce(r.node_ids[1], 'i=85')
JOIN node_children c ON c.system_name = s.system_name AND c.parent_id = s.node_id
WHERE request_kind = 'browse' AND coalesce(system_type, 'Opc') = 'Opc'
    AND (name_filter IS NULL OR try(regexp_full_match(c.browse_name, name_filter)))
