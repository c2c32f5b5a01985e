SELECT request_id, device, time_ms, value_text, status, server_iso
FROM (SELECT *, coalesce(destination, 'root.gateway') || '.' || system_name || '.' AS head,
    '.' || regexp_replace(node, '[/;:.= -]', '_', 'g') AS tail FROM history_calls)
JOIN iotdb_records USING (logger_id)
WHERE time_ms BETWEEN from_ms AND to_ms AND starts_with(device, head) AND ends_with(device[length(head) + 1:], tail)
