WITH typed AS (
    SELECT w.*, n.data_type, t.number,
        CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS HUGEINT) END AS whole,
        1::HUGEINT << CASE regexp_replace(n.data_type, '^U', '')
            WHEN 'Int16' THEN 15 WHEN 'Int32' THEN 31 WHEN 'Integer' THEN 31 WHEN 'Int64' THEN 63 END AS half
    FROM write_pairs w LEFT JOIN text_numbers t USING (text)
    LEFT JOIN all_nodes n ON n.system_name = w.system_name AND n.node_id = w.node_id AND n.node_class = 'Variable'
    WHERE system_type = 'Opc'
), converted AS (
    SELECT *,
        CASE data_type WHEN 'Double' THEN number
            WHEN 'Float' THEN coalesce(try_cast(number AS FLOAT)::DOUBLE, number * 'Infinity'::DOUBLE) END
                AS value_number,
        CASE WHEN data_type = 'String' THEN text
            WHEN data_type = 'Boolean' THEN (lower(text) NOT IN ('0', 'false'))::VARCHAR
            WHEN data_type IN ('Byte', 'SByte') AND text != '' THEN ('0x' || hex(encode(text))[:2])::INT::VARCHAR
            WHEN whole >= -half AND whole < half
                THEN (CASE WHEN data_type LIKE 'U%' AND whole < 0 THEN whole + 2 * half ELSE whole END)::VARCHAR
        END AS value_text
    FROM typed
)
SELECT request_id, pos, node_id, data_type, value_number IS NOT NULL OR value_text IS NOT NULL AS ok, value_number,
    value_text
FROM converted
