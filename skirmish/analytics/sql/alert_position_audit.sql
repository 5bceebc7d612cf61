WITH recent AS (
    SELECT e.ts AS alert_ts, f.*
    FROM (SELECT DISTINCT ts, unnest([device_a, device_b]) AS device_id FROM archived_alerts) e
    JOIN fixes f ON f.device_id = e.device_id AND f.ts BETWEEN e.ts - 60000 AND e.ts
    QUALIFY row_number() OVER (PARTITION BY e.ts, e.device_id ORDER BY f.ts DESC) = 1
)
SELECT e.ts, device_a, device_b, a.ts AS fix_ts_a, b.ts AS fix_ts_b,
       CASE WHEN a.ts + b.ts IS NOT NULL THEN metres(a, b) END AS fix_distance_m,
       CASE WHEN fix_distance_m IS NULL THEN 'no_fix' WHEN fix_distance_m < 50 THEN 'confirmed'
            ELSE 'apart' END AS verdict
FROM silver_alerts e
LEFT JOIN recent a ON a.alert_ts = e.ts AND a.device_id = device_a
LEFT JOIN recent b ON b.alert_ts = e.ts AND b.device_id = device_b
