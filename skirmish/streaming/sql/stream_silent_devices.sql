SELECT device_id, received_at AS last_heard_at, back_at,
       (epoch_us(back_at) - epoch_us(received_at)) // 1000 AS silent_ms
FROM (
    SELECT *, lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS back_at
    FROM (SELECT DISTINCT device_id, received_at FROM position_readings WHERE device_id IS NOT NULL)
)
WHERE epoch_us(coalesce(back_at, (SELECT max(received_at) FROM position_readings)))
      - epoch_us(received_at) > 60000000
