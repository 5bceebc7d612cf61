WITH RECURSIVE kept AS (
    SELECT device_a, device_b, min(ts) AS ts FROM silver_alerts GROUP BY ALL
    UNION ALL
    SELECT k.device_a, k.device_b, min(e.ts)
    FROM kept k JOIN silver_alerts e
      ON e.device_a = k.device_a AND e.device_b = k.device_b AND e.ts >= k.ts + 60000
    GROUP BY ALL
)
SELECT k.device_a, k.device_b, k.ts, count(*) - 1 AS nb_suppressed
FROM kept k JOIN silver_alerts e
  ON e.device_a = k.device_a AND e.device_b = k.device_b AND e.ts >= k.ts AND e.ts < k.ts + 60000
GROUP BY ALL
