WITH arrivals AS (
    SELECT logger_id, recv_us // 1000000 AS tick, loggable FROM received_points WHERE logger_kind != 'OpcUaServer'
)
SELECT logger_id, make_timestamp(tick * 1000000) AS second_start, count(loggable) AS input_values,
    count(*) FILTER (loggable) AS output_values
FROM (SELECT logger_id, unnest(range(min(tick), max(tick) + 1)) AS tick FROM arrivals GROUP BY logger_id)
LEFT JOIN arrivals USING (logger_id, tick)
GROUP BY ALL
