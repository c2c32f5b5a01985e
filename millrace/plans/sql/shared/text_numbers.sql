-- Every value text that spells a number, with that number.
SELECT text, try_cast(regexp_replace(text, '[fFdD]?[\x00-\x20]*$|^[\x00-\x20]*\+?', '', 'g') AS DOUBLE) AS number
FROM (
    SELECT value_text AS text FROM data_points
    UNION SELECT value_text FROM plain_readings
    UNION SELECT flat_value FROM flat_polls
    UNION SELECT unnest(metrics).value_text FROM mqtt_messages
    UNION SELECT unnest(node_values) FROM client_requests
)
WHERE regexp_full_match(text, '[\x00-\x20]*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)[\x00-\x20]*')
