SELECT device_id, count(*) AS nb_readings
FROM position_readings WHERE device_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL ORDER BY nb_readings DESC, device_id
