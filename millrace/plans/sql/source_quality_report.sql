SELECT system_type, system_name, count(*) AS points, sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (value_text IS NULL) AS no_value, count(*) FILTER (isnan(number)) AS nan_values,
    count(*) FILTER (status_code NOT IN ('', 'Good')) AS not_good, count(*) FILTER (NOT timed) AS bad_time,
    count(*) FILTER (timed AND recv_us - source_us > 60000000) AS late,
    count(*) FILTER (timed AND source_us - recv_us > 60000000) AS ahead,
    count(*) FILTER (timed AND source_us < newest) AS out_of_order
FROM (
    SELECT *, source_us >= 1000000 AS timed,
        max(source_us) OVER (PARTITION BY system_type, system_name, topic_name, nodeid ORDER BY seq) AS newest
    FROM bus_points JOIN (SELECT seq, count(*) AS copies FROM data_points GROUP BY seq) USING (seq)
)
GROUP BY ALL
