WITH claims AS (
    SELECT device_id, ts, min(faction) AS faction,
           min(faction) <> lag(min(faction)) OVER (PARTITION BY device_id ORDER BY ts) AS defects
    FROM position_readings WHERE device_id IS NOT NULL AND ts IS NOT NULL AND faction <> ''
    GROUP BY device_id, ts
), periods AS (
    SELECT device_id, faction, min(ts) AS valid_from, count(*) AS nb_readings
    FROM (SELECT *, count(*) FILTER (defects) OVER (PARTITION BY device_id ORDER BY ts) AS period FROM claims)
    GROUP BY device_id, faction, period
)
SELECT device_id, valid_from, lead(valid_from) OVER in_order AS valid_to, faction,
       lag(faction) OVER in_order AS previous_faction, nb_readings
FROM periods WINDOW in_order AS (PARTITION BY device_id ORDER BY valid_from)
