-- Enabled loggers, with defaults filled in.
SELECT logger_id, logger_kind, destination, key_name,
    lower(coalesce(message_format, 'Json')) AS format, coalesce(bulk_messages, false) AS bulk,
    CASE WHEN block_size > 0 THEN block_size ELSE 2000 END AS block,
    CASE WHEN queue_size > 0 THEN queue_size ELSE 10000 END AS capacity
FROM loggers WHERE enabled IS NOT FALSE
