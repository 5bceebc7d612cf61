SELECT ts, device_id, latitude, longitude, faction, status
FROM position_readings WHERE device_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id, ts
    ORDER BY latitude NULLS FIRST, longitude NULLS FIRST, faction NULLS FIRST, status NULLS FIRST
) = 1
