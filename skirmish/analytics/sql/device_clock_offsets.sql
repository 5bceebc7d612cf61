SELECT device_id, arrival_date AS date, count(*) AS nb_readings,
       count(*) FILTER (abs(delay_ms) > 600000) AS nb_untimely,
       min(delay_ms) FILTER (abs(delay_ms) <= 600000) AS offset_ms
FROM delayed
WHERE device_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
