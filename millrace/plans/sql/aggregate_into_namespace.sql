SELECT full_name, first_value(items[-1]) OVER arrivals AS variable_name,
    first_value(value_type) OVER arrivals AS data_type,
    seq, value_text, status_code IN ('', 'Good') AS good, source_us, server_us
FROM served_points WHERE len(items) > 0
WINDOW arrivals AS (PARTITION BY full_name ORDER BY seq)
QUALIFY lead(seq) OVER arrivals IS NULL
