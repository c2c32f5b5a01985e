SELECT system_name, node_id,
    (SELECT min(len(names))::INT FROM node_walks w
        WHERE w.system_name = n.system_name AND w.node_id = n.node_id AND origin = 'i=85') AS depth,
    EXISTS (SELECT 1 FROM node_walks w
        JOIN node_children c ON c.system_name = w.system_name AND c.parent_id = w.node_id AND c.node_id = w.origin
        WHERE w.system_name = n.system_name AND w.origin = n.node_id) AS on_cycle,
    (SELECT count(*)::INT FROM node_children c WHERE c.system_name = n.system_name AND c.node_id = n.node_id)
        AS parent_count,
    (SELECT count(*)::INT FROM node_children c
        ANTI JOIN all_nodes p ON p.system_name = c.system_name AND p.node_id = c.parent_id
        WHERE c.system_name = n.system_name AND c.node_id = n.node_id) AS missing_parents
FROM all_nodes n WHERE NOT standard AND node_class IN ('Object', 'Variable')
