SELECT system_name AS sys, address AS nodeid, address, poll_time AS sourcetime, epoch_us(poll_time) AS server_us,
    CASE WHEN NOT isnan(number) THEN number END AS numericvalue,
    CASE WHEN number IS NULL OR isnan(number) THEN value_text END AS stringvalue, '' AS status
FROM published_polls p LEFT JOIN text_numbers ON text = value_text
WHERE value_text IS NOT NULL AND epoch_us(poll_time) >= 1000000 AND EXISTS (SELECT 1 FROM json_rules r
    WHERE logger_kind = 'Jdbc' AND system_type = 'Plc' AND r.system_name = p.system_name AND topic_node = p.address)
QUALIFY seq = min(seq) OVER (PARTITION BY system_name, address, poll_time)
