-- Every hierarchical reference to an Object or Variable, with its place in the node's list.
SELECT * EXCLUDE (link), link.parent_id, link.reference_type
FROM (SELECT * EXCLUDE (parents), unnest(parents) AS link, generate_subscripts(parents, 1) AS place FROM all_nodes)
WHERE node_class IN ('Object', 'Variable') AND link.parent_id IS NOT NULL
    AND link.reference_type IN ('Organizes', 'HasComponent', 'HasProperty')
