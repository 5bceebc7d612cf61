SELECT a.device_id AS device_a, a.ts AS ts_a, b.device_id AS device_b, b.ts AS ts_b,
       a.faction AS faction_a, b.faction AS faction_b,
       (a.latitude + b.latitude) / 2 AS latitude, (a.longitude + b.longitude) / 2 AS longitude,
       metres(a, b) AS distance_m,
       floor(epoch_us(a.arrival) / 15000000) = floor(epoch_us(b.arrival) / 15000000) AS same_round
FROM faction_fixes a JOIN faction_fixes b ON b.ts BETWEEN a.ts - 15000 AND a.ts + 15000
WHERE a.device_id < b.device_id AND a.faction <> b.faction AND distance_m < 50
