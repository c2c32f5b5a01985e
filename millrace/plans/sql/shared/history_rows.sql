-- The stored history as results show it.
SELECT sys, nodeid, address, make_timestamp(epoch_us(sourcetime)) AS sourcetime, epoch_us(servertime) AS server_us,
    numericvalue, stringvalue, status
FROM stored_history
