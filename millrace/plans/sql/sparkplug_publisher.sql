SELECT logger_id, seq, ((row_number() OVER (PARTITION BY logger_id ORDER BY seq) - 1) % 256)::INT AS message_seq,
    coalesce(array_to_string(items[:-2], '/'), '') AS folder,
    CASE WHEN metric_type IS NOT NULL THEN coalesce(items[-1], '') END AS metric_name, metric_type,
    CASE WHEN metric_type IS NOT NULL THEN value_text END AS metric_value,
    CASE WHEN metric_type IS NOT NULL THEN source_ms END AS metric_ms
FROM (
    SELECT *, CASE WHEN value_type IN ('Boolean', 'Float', 'Double', 'String', 'UUID') THEN value_type
        ELSE CASE value_type WHEN 'Byte' THEN 'Int8' WHEN 'Short' THEN 'Int16' WHEN 'Integer' THEN 'Int32'
            WHEN 'Long' THEN 'Int64' WHEN 'Date' THEN 'DateTime' WHEN 'Object' THEN 'String' END END AS metric_type
    FROM received_points WHERE loggable AND logger_kind IN ('Kafka', 'Mqtt') AND NOT bulk AND format = 'sparkplugb'
)
