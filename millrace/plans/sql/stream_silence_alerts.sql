SELECT system_name, nodeid, make_timestamp(recv_us) AS silent_since,
    make_timestamp(lead(recv_us) OVER series) AS resumed_at
FROM bus_points
WINDOW series AS (PARTITION BY system_name, nodeid ORDER BY recv_us, seq)
QUALIFY coalesce(lead(recv_us) OVER series, max(recv_us) OVER ()) - recv_us > 600000000
