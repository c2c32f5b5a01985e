SELECT system_name AS sys, node_id AS nodeid, address, make_timestamp(source_us) AS sourcetime, server_us,
    CASE WHEN NOT isnan(number) THEN number END AS numericvalue,
    CASE WHEN number IS NULL OR isnan(number) THEN value_text END AS stringvalue, status
FROM plain_readings JOIN monitored_nodes USING (system_name, node_id) LEFT JOIN text_numbers ON text = value_text
WHERE topic_name IN (SELECT topic_name FROM json_rules WHERE logger_kind = 'Jdbc')
    AND seq IN (SELECT seq FROM watched_readings) AND value_text IS NOT NULL AND source_us >= 1000000
QUALIFY row_number() OVER (PARTITION BY system_name, node_id, source_us ORDER BY seq, address) = 1
