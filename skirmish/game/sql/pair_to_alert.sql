SELECT greatest(a.ts, b.ts) AS ts, a.device_id AS device_a, b.device_id AS device_b,
       a.faction AS faction_a, b.faction AS faction_b,
       (a.latitude + b.latitude) / 2 AS latitude, (a.longitude + b.longitude) / 2 AS longitude,
       metres(a, b) AS distance_m
FROM faction_fixes a JOIN faction_fixes b ON b.ts BETWEEN a.ts - 15000 AND a.ts + 15000
WHERE a.device_id < b.device_id AND a.faction <> b.faction AND distance_m < 50
