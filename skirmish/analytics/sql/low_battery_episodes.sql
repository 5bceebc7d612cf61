WITH reports AS (
    SELECT device_id, ts, bool_or(status IS NOT DISTINCT FROM 'LOW_BATTERY') AS is_low
    FROM position_readings WHERE device_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), linked AS (
    SELECT *, lead(ts) OVER in_order - ts AS pause,
           NOT lag(is_low) OVER in_order OR ts - lag(ts) OVER in_order > 300000 AS starts
    FROM reports WINDOW in_order AS (PARTITION BY device_id ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY ts) AS episode
    FROM linked WHERE is_low
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS nb_readings,
       if(last(pause ORDER BY ts) <= 300000, 'recovered', 'silence') AS ended_by
FROM numbered GROUP BY device_id, episode HAVING count(*) >= 3
