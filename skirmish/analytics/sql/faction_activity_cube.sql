SELECT grouping(date, faction, hour)::INT AS pooled, date, faction, hour, count(*) AS nb_positions,
       count(DISTINCT device_id) AS active_devices
FROM (SELECT *, hour(event_time)::INT AS hour FROM silver_positions)
GROUP BY CUBE (date, faction, hour) HAVING count(*) > 0
