SELECT round_start, ts, device_a, device_b, faction_a, faction_b, violation
FROM detected WHERE origin = 'recording' AND violation IS NOT NULL
