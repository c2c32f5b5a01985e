SELECT l.system_name, parent_id, l.node_id, reference_type, l.node_class, browse_name, display_name
FROM node_links l JOIN node_walks w ON w.system_name = l.system_name AND w.node_id = l.parent_id AND origin = 'i=85'
UNION SELECT system_name, '', 'i=85', '', 'Object', 'Objects', 'Objects' FROM opc_nodes
