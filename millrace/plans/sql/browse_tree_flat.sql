SELECT system_name, node_id, array_to_string(names, '/') AS node_path, min(len(names))::INT AS depth, display_name,
    data_type
FROM node_walks JOIN all_nodes USING (system_name, node_id, node_class)
WHERE origin = 'i=85' AND node_class = 'Variable' GROUP BY ALL
