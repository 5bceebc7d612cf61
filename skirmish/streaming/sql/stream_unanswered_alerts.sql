SELECT id AS alert_id, ts, device_a, device_b, created_at
FROM alerts a
WHERE NOT EXISTS (
    SELECT 1 FROM combat_results r
    WHERE r.ts = a.ts AND r.device_a = a.device_a AND r.device_b = a.device_b
      AND epoch_us(r.created_at) - epoch_us(a.created_at) BETWEEN 0 AND 300000000
)
