WITH RECURSIVE track AS (
    SELECT *, row_number() OVER along AS place, ts - lag(ts) OVER along AS gap_ms
    FROM fixes WINDOW along AS (PARTITION BY device_id ORDER BY ts)
), runs AS MATERIALIZED (
    SELECT a.*, coalesce(min(b.place) FILTER (b.place > a.place AND (b.gap_ms > 300000 OR metres(a, b) >= 50)) - 1,
                         max(b.place)) AS last_place
    FROM track a JOIN track b ON a.device_id = b.device_id AND b.place >= a.place
    GROUP BY ALL
), anchors AS (
    FROM runs WHERE place = 1
    UNION ALL
    SELECT runs.* FROM anchors JOIN runs ON runs.device_id = anchors.device_id AND runs.place = anchors.last_place + 1
)
SELECT a.device_id, a.ts AS start_ts, b.ts AS end_ts, b.place - a.place + 1 AS nb_fixes, a.latitude, a.longitude
FROM anchors a JOIN track b ON a.device_id = b.device_id AND b.place = a.last_place
WHERE b.ts - a.ts >= 120000
