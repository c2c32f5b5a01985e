-- The polls that enabled controller drivers pass on.
SELECT seq, system_name, address, make_timestamp(epoch_us(poll_time)) AS poll_time, flat_value AS value_text
FROM (
    SELECT *, json_array(scalar_value, coalesce(list_value, []), coalesce(struct_value, []))::VARCHAR AS answer
    FROM flat_polls JOIN drivers USING (system_name) WHERE system_type = 'Plc' AND enabled IS NOT FALSE
)
QUALIFY changes_only IS FALSE OR answer IS DISTINCT FROM lag(answer)
    OVER (PARTITION BY system_name, address ORDER BY seq)
