SELECT * FROM influx_points
