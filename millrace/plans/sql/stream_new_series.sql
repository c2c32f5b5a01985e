SELECT system_name, nodeid, seq, make_timestamp(recv_us) AS recv_time, system_type, address, value_type
FROM bus_points p
WHERE loggable AND NOT EXISTS (SELECT 1 FROM stored_history h WHERE h.sys = p.system_name AND h.nodeid = p.nodeid)
QUALIFY seq = min(seq) OVER (PARTITION BY system_name, nodeid)
