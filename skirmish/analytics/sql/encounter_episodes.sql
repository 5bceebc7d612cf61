WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY device_a, device_b ORDER BY ts) AS gap FROM silver_alerts
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY device_a, device_b ORDER BY ts) AS episode
    FROM gaps
)
SELECT device_a, device_b, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS nb_alerts,
       min(distance_m) AS min_distance_m, arg_min(faction_a, ts) AS faction_a, arg_min(faction_b, ts) AS faction_b
FROM numbered GROUP BY device_a, device_b, episode
