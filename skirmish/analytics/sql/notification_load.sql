WITH notifications AS (
    SELECT id, ts, device_a AS device_id, nullif(device_b, device_a) AS opponent FROM archived_alerts
    UNION SELECT id, ts, device_b, nullif(device_a, device_b) FROM archived_alerts
)
SELECT device_id, epoch_ms(ts)::DATE AS date, count(*) AS nb_notifications,
       count(DISTINCT opponent) AS nb_opponents, max(burst) AS peak_per_minute
FROM (
    SELECT *, count(*) OVER (PARTITION BY device_id ORDER BY ts RANGE 59999 PRECEDING) AS burst
    FROM notifications
)
GROUP BY ALL
