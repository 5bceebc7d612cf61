WITH candidates AS (
    SELECT a.device_id, a.ts, b.device_id AS opponent_id, b.ts AS opponent_ts, b.faction AS opponent_faction,
           metres(a, b) AS distance_m
    FROM faction_fixes a JOIN faction_fixes b ON floor(a.ts / 15000) = floor(b.ts / 15000)
    WHERE a.device_id <> b.device_id AND a.faction <> b.faction AND distance_m < 500
)
SELECT device_id, ts, opponent_id, opponent_faction, distance_m,
       count(DISTINCT CASE WHEN distance_m < 50 THEN opponent_id END) OVER (PARTITION BY device_id, ts)
           AS nb_in_range
FROM faction_fixes LEFT JOIN candidates USING (device_id, ts)
QUALIFY row_number() OVER (
    PARTITION BY device_id, ts ORDER BY round(distance_m, 3), opponent_id, opponent_ts
) = 1
