SELECT * FROM position_readings WHERE device_id IS NOT NULL AND ts IS NOT NULL
