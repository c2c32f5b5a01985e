SELECT request_id, pos, system_name, node_id AS address, text AS value_text,
    EXISTS (SELECT 1 FROM drivers d WHERE d.system_type = 'Plc' AND d.system_name = w.system_name
        AND enabled IS NOT FALSE) AS ok
FROM write_pairs w WHERE system_type = 'Plc'
