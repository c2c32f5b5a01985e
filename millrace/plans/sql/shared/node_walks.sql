-- Every walk from any node, of no or more steps, that visits no node twice.
SELECT system_name, node_id AS origin, node_id, node_class, [node_id] AS ids, []::VARCHAR[] AS names,
    []::VARCHAR[] AS classes
FROM all_nodes
UNION ALL
SELECT w.system_name, w.origin, c.node_id, c.node_class, list_append(w.ids, c.node_id),
    list_append(w.names, c.browse_name), list_append(w.classes, c.node_class)
FROM node_walks w JOIN node_children c ON c.system_name = w.system_name AND c.parent_id = w.node_id
WHERE NOT list_contains(w.ids, c.node_id)
