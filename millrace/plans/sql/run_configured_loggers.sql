SELECT l.logger_id, l.logger_kind, count(seq) AS received, count(seq) FILTER (value_text IS NULL) AS no_value,
    count(value_text) FILTER (NOT loggable) AS bad_time, count(seq) FILTER (loggable) AS taken,
    count(DISTINCT (system_type, system_name)) FILTER (seq IS NOT NULL) AS sources
FROM live_loggers l LEFT JOIN received_points USING (logger_id)
WHERE l.logger_kind != 'OpcUaServer' GROUP BY ALL
