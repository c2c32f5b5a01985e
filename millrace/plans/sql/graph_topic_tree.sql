SELECT DISTINCT system_name, array_to_string(chain[:i - 1], '/') AS parent_path,
    CASE WHEN i = len(chain) THEN 'value' ELSE 'folder' END AS child_kind,
    CASE WHEN i = len(chain) THEN address ELSE array_to_string(chain[:i], '/') END AS child_path, chain[i] AS child_name
FROM (
    SELECT system_name, address, ['Mqtt', system_name] || items AS chain, unnest(range(2, len(items) + 3)) AS i
    FROM received_points WHERE loggable AND logger_kind = 'Neo4j' AND system_type = 'Mqtt' AND len(items) > 0
)
