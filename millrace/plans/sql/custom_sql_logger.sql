-- With the default statements.
SELECT request_id, logger_id, source_us, server_us, num AS value_number,
    CASE WHEN num IS NULL THEN txt END AS value_text, status
FROM (
    SELECT DISTINCT request_id, c.logger_id, epoch_us(sourcetime) AS source_us, server_us, numericvalue AS num,
        stringvalue AS txt, coalesce(nullif(status, ''), 'Good') AS status
    FROM history_calls c JOIN (
        SELECT * FROM history_rows UNION ALL BY NAME
        SELECT * FROM history_points JOIN (SELECT logger_id, seq FROM received_points) USING (seq)
    ) r ON sys = system_name AND node IN (nodeid, address) AND coalesce(r.logger_id, c.logger_id) = c.logger_id
    WHERE logger_kind = 'Jdbc' AND epoch_us(sourcetime) BETWEEN from_ms * 1000 AND to_ms * 1000
)
