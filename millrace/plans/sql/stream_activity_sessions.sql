SELECT system_name, nodeid, make_timestamp(min(source_us)) AS first_time, make_timestamp(max(source_us)) AS last_time,
    count(*) AS points
FROM (
    SELECT *, count(*) FILTER (pause > 10000000) OVER (PARTITION BY system_name, nodeid ORDER BY source_us, seq)
        AS burst
    FROM (SELECT *, source_us - lag(source_us) OVER (PARTITION BY system_name, nodeid ORDER BY source_us, seq) AS pause
        FROM bus_points WHERE loggable)
)
GROUP BY system_name, nodeid, burst
