SELECT * FROM plain_readings
