-- The backlog is the largest excess of arrivals over drain in any run of seconds that ends now.
WITH busy AS (
    SELECT logger_id, block, capacity, recv_us // 1000000 AS tick, count(*) AS arrivals
    FROM received_points WHERE logger_kind != 'OpcUaServer' AND value_text IS NOT NULL GROUP BY ALL
), summed AS (
    SELECT *, sum(arrivals) OVER (PARTITION BY logger_id ORDER BY tick)::BIGINT AS so_far FROM busy
), depths AS (
    SELECT n.logger_id, n.tick, n.arrivals, n.capacity,
        greatest(max(n.so_far - e.so_far + e.arrivals - n.block * (n.tick - e.tick + 1)), 0) AS backlog
    FROM summed n JOIN summed e ON e.logger_id = n.logger_id AND e.tick <= n.tick GROUP BY ALL
)
SELECT logger_id, make_timestamp(tick * 1000000) AS second_start, arrivals, backlog, backlog > capacity AS over_capacity
FROM depths
