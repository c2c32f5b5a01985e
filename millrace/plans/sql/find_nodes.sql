SELECT request_id, n.node_id, min(len(classes))::INT AS depth, n.node_class, n.browse_name, n.display_name
FROM client_requests r
JOIN node_walks w ON w.system_name = r.system_name AND w.origin = coalesce(r.node_ids[1], 'i=85')
JOIN all_nodes n ON n.system_name = w.system_name AND n.node_id = w.node_id
WHERE request_kind = 'find' AND coalesce(system_type, 'Opc') = 'Opc'
    AND len(classes) > 0 AND NOT list_contains(classes[:-2], 'Variable')
    AND (name_filter IS NULL OR try(regexp_full_match(n.browse_name, name_filter)))
GROUP BY ALL
