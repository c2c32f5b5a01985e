SELECT component, row_number() OVER (PARTITION BY component ORDER BY seq)::INT - 1 AS pos, seq,
    make_timestamp(epoch_us(log_time)) AS log_time, log_level, message
FROM (SELECT * FROM (SELECT DISTINCT * FROM component_logs)
    QUALIFY row_number() OVER (PARTITION BY component ORDER BY seq DESC) <= 100)
