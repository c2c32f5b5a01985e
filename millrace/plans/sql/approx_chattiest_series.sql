SELECT system_name, nodeid, sum(count(*)) OVER (PARTITION BY system_name)::BIGINT AS system_rows,
    count(*) AS estimated_rows
FROM bus_points JOIN (SELECT seq FROM data_points) USING (seq)
GROUP BY system_name, nodeid QUALIFY estimated_rows * 100 >= system_rows
