SELECT system_type, system_name, date_trunc('second', make_timestamp(recv_us)) AS second_start,
    count(*) AS input_values, count(*) FILTER (loggable) AS valid_values
FROM bus_points GROUP BY ALL
