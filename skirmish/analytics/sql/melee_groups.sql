WITH RECURSIVE links AS (
    SELECT date_trunc('minute', event_time) AS minute_start, ts, device_a, device_b
    FROM silver_alerts WHERE device_a <> device_b
), edges AS (
    SELECT minute_start, device_a AS device, device_b AS other FROM links
    UNION SELECT minute_start, device_b, device_a FROM links
), reached AS (
    SELECT minute_start, device, device AS origin FROM edges
    UNION
    SELECT minute_start, other, origin FROM reached JOIN edges USING (minute_start, device) WHERE origin < other
), members AS (
    SELECT minute_start, device AS device_a, min(origin) AS melee_id FROM reached GROUP BY ALL
)
SELECT minute_start, melee_id, count(DISTINCT device_a) AS nb_devices, count(ts) AS nb_alerts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM members LEFT JOIN links USING (minute_start, device_a) GROUP BY ALL
