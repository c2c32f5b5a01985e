-- The points that any OPC UA server shows.
SELECT * FROM bus_points
WHERE value_text IS NOT NULL AND seq IN (SELECT seq FROM received_points WHERE logger_kind = 'OpcUaServer')
