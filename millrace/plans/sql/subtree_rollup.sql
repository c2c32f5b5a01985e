SELECT system_name, o.node_id, count(v.node_id) AS variables, count(r.readings) AS reporting,
    coalesce(sum(r.readings), 0)::BIGINT AS readings, count(*) FILTER (r.bad) AS not_good,
    make_timestamp(epoch_us(max(r.newest))) AS last_recv_time
FROM (SELECT system_name, node_id, node_id AS origin FROM all_nodes
    WHERE node_class = 'Object' AND (NOT standard OR node_id = 'i=85')) o
LEFT JOIN (SELECT DISTINCT system_name, origin, node_id, node_id AS item FROM node_walks
    WHERE node_class = 'Variable') v
    USING (system_name, origin)
LEFT JOIN (
    SELECT system_name, node_id AS item, count(DISTINCT seq) AS readings, max(recv_time) AS newest,
        arg_max(status_number IS DISTINCT FROM 0, seq) AS bad
    FROM opc_readings GROUP BY ALL
) r USING (system_name, item)
GROUP BY ALL
