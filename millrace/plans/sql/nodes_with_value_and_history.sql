SELECT system_name, node_id, browse_name, seq, value_text, status_number,
    coalesce((SELECT list({source_us: epoch_us(sourcetime), numericvalue: numericvalue, stringvalue: stringvalue}
        ORDER BY sourcetime)
        FROM history_rows WHERE sys = n.system_name AND nodeid = n.node_id
            AND sourcetime BETWEEN TIMESTAMP '2025-03-31 17:00:00' AND TIMESTAMP '2025-03-31 23:00:00'), []) AS history
FROM all_nodes n
LEFT JOIN (SELECT * FROM opc_readings QUALIFY row_number()
    OVER (PARTITION BY system_name, node_id ORDER BY seq DESC) = 1)
    USING (system_name, node_id)
WHERE node_class = 'Variable'
