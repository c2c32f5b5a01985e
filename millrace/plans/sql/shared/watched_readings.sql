-- Each reading of an enabled OPC UA driver once, with that driver's settings.
SELECT *, epoch_us(recv_time) AS recv_us
FROM (SELECT DISTINCT * FROM opc_readings) JOIN drivers USING (system_name)
WHERE system_type = 'Opc' AND enabled IS NOT FALSE
