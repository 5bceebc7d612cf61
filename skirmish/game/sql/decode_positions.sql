SELECT topic, msg_partition, msg_offset, ts, device_id, latitude, longitude, faction, status,
       ts IS NOT NULL AND device_id IS NOT NULL AS is_valid
FROM decoded WHERE origin = 'topic'
