SELECT ts, device_id, latitude, longitude, faction, status, kafka_ts AS received_at
FROM decoded
WHERE origin = 'topic'
