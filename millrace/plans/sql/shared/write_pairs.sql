-- The positions of write calls that have both a node and a value.
SELECT request_id, i::INT - 1 AS pos, coalesce(system_type, 'Opc') AS system_type, system_name,
    node_ids[i] AS node_id, node_values[i] AS text
FROM (SELECT *, generate_subscripts(node_ids, 1) AS i FROM client_requests WHERE request_kind = 'write')
WHERE node_ids[i] IS NOT NULL AND node_values[i] IS NOT NULL
