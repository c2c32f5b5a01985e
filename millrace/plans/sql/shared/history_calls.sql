-- Readable history calls to enabled loggers, with their window in milliseconds.
SELECT request_id, logger_id, logger_kind, destination, system_name, node_ids[1] AS node,
    coalesce(epoch_ms(request_time) - last_seconds * 1000::BIGINT, f.ms, epoch_ms(request_time)) AS from_ms,
    coalesce(t.ms, epoch_ms(request_time)) AS to_ms
FROM client_requests JOIN live_loggers USING (logger_id)
LEFT JOIN text_times f ON f.text = from_iso LEFT JOIN text_times t ON t.text = to_iso
WHERE request_kind = 'history' AND (from_iso IS NULL OR f.ms IS NOT NULL) AND (to_iso IS NULL OR t.ms IS NOT NULL)
