-- The points that any relational logger takes, in history shape.
SELECT seq, value_text, system_name AS sys, nodeid, address, make_timestamp(source_us) AS sourcetime, server_us,
    CASE WHEN NOT isnan(number) THEN number END AS numericvalue,
    CASE WHEN number IS NULL OR isnan(number) THEN value_text END AS stringvalue, status_code AS status
FROM bus_points
WHERE loggable AND seq IN (SELECT seq FROM received_points WHERE logger_kind = 'Jdbc')
