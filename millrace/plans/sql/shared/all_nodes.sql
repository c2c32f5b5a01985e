-- The nodes of every address space, standard folders included.
SELECT *, false AS standard FROM opc_nodes WHERE node_id NOT IN ('i=84', 'i=85', 'i=86', 'i=87')
UNION ALL
SELECT system_name, id, 'Object', name, name, NULL,
    CASE WHEN name != 'Root' THEN [{parent_id: 'i=84', reference_type: 'Organizes'}] END, true
FROM (
    SELECT system_name, unnest(['i=84', 'i=85', 'i=86', 'i=87']) AS id,
        unnest(['Root', 'Objects', 'Types', 'Views']) AS name
    FROM (SELECT DISTINCT system_name FROM opc_nodes)
)
