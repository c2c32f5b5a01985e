-- Each point once, with its names, its number and its times in every unit.
SELECT p.* EXCLUDE (browse_path), n.number,
    [item FOR item IN browse_path IF item IS NOT NULL] AS path,
    CASE WHEN topic_type = 'Path' THEN path ELSE [topic_node] END AS items,
    coalesce(array_to_string(items, '/'), '') AS address,
    coalesce(nullif(topic_node, ''), array_to_string(path, '/'), '') AS nodeid,
    concat_ws('/', system_type, system_name, topic_type, address) AS full_name,
    epoch_us(recv_time) AS recv_us, epoch_us(source_time) AS source_us, epoch_us(server_time) AS server_us,
    source_us // 1000 AS source_ms, (server_us - (server_us % 1000 + 1000) % 1000) // 1000 AS server_ms,
    regexp_replace(strftime(make_timestamp(source_us), '%Y-%m-%dT%H:%M:%S.%fZ'), '(\.000)?000Z', 'Z') AS source_iso,
    regexp_replace(strftime(make_timestamp(server_us), '%Y-%m-%dT%H:%M:%S.%fZ'), '(\.000)?000Z', 'Z') AS server_iso,
    value_text IS NOT NULL AND source_us >= 1000000 AS loggable
FROM (SELECT DISTINCT * FROM data_points) p LEFT JOIN text_numbers n ON n.text = p.value_text
