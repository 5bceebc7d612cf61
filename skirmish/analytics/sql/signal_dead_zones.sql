SELECT floor(from_latitude * 1000)::BIGINT AS cell_y, floor(from_longitude * 1000)::BIGINT AS cell_x,
       sum(missed)::BIGINT AS nb_missed, count(DISTINCT device_id) FILTER (missed > 0) AS nb_devices,
       sum(missed) / (sum(missed) + count(*)) AS missed_share
FROM (SELECT *, greatest((ts - from_ts + 7500) // 15000 - 1, 0) AS missed FROM steps WHERE ts - from_ts <= 300000)
GROUP BY cell_y, cell_x
HAVING nb_missed > 0
