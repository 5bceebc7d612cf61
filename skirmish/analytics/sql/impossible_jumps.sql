SELECT device_id, ts, from_ts, latitude, longitude, distance_m, speed_mps
FROM steps WHERE distance_m > 500 AND speed_mps > 50
