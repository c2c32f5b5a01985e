SELECT * FROM changed_readings
