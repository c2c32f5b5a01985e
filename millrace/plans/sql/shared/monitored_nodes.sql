-- The nodes and addresses that each OPC topic name selects.
SELECT DISTINCT topic_name, node_id, address, system_name
FROM pattern_walks w
WHERE NOT EXISTS (SELECT 1 FROM pattern_walks d
    WHERE d.topic_name = w.topic_name AND len(d.ids) > len(w.ids) AND d.ids[:len(w.ids)] = w.ids)
UNION ALL
SELECT topic_name, topic_node, topic_node, system_name FROM parsed_names
WHERE system_type = 'Opc' AND topic_type = 'Node'
