-- Each OPC UA reading once, converted.
SELECT seq, system_name, node_id,
    CASE WHEN value_text IS NULL THEN NULL WHEN opc_type = 'SByte' THEN 'Byte' WHEN opc_type = 'Int16' THEN 'Short'
        WHEN opc_type IN ('Byte', 'UInt16', 'Int32') THEN 'Integer'
        WHEN opc_type IN ('UInt32', 'Int64', 'UInt64') THEN 'Long'
        WHEN opc_type = 'DateTime' THEN 'Date' WHEN opc_type = 'Guid' THEN 'UUID'
        WHEN opc_type IN ('Boolean', 'Float', 'Double', 'Array') THEN opc_type ELSE 'String' END AS value_type,
    CASE WHEN opc_type = 'UInt64' AND regexp_full_match(value_text, '\d+')
            AND try_cast(value_text AS UBIGINT) > 9223372036854775807
        THEN (try_cast(value_text AS HUGEINT) - 18446744073709551616)::VARCHAR ELSE value_text END AS value_text,
    CASE hex(status_number) WHEN '0' THEN 'Good' WHEN '40000000' THEN 'Uncertain' WHEN '80000000' THEN 'Bad'
        WHEN '800A0000' THEN 'Bad_Timeout' WHEN '808C0000' THEN 'Bad_SensorFailure' ELSE '' END AS status,
    coalesce(epoch_us(source_time), 0) AS source_us, coalesce(epoch_us(server_time), 0) AS server_us
FROM (SELECT DISTINCT * FROM opc_readings)
