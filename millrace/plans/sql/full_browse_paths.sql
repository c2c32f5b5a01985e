WITH RECURSIVE first_parents AS (
    SELECT l.system_name, l.node_id, arg_min(p.node_id, place) AS parent_id,
        arg_min(p.browse_name, place) AS parent_name
    FROM node_links l JOIN all_nodes p ON p.system_name = l.system_name AND p.node_id = l.parent_id
    WHERE p.node_class IN ('Object', 'Variable') GROUP BY ALL
), climbs AS (
    SELECT system_name, node_id, browse_name AS full_path, [node_id] AS ids
    FROM all_nodes WHERE NOT standard AND node_class IN ('Object', 'Variable')
    UNION ALL
    SELECT c.system_name, c.node_id, parent_name || '/' || full_path, list_append(ids, parent_id)
    FROM climbs c JOIN first_parents p ON p.system_name = c.system_name AND p.node_id = ids[-1]
    WHERE NOT list_contains(ids, parent_id)
)
SELECT system_name, node_id, full_path, len(ids)::INT - 1 AS ancestors, ids[-1] = 'i=84' AS rooted
FROM climbs QUALIFY len(ids) = max(len(ids)) OVER (PARTITION BY system_name, node_id)
