SELECT epoch_ms((floor(ts / 300000)::BIGINT - steps_back) * 300000) AS window_start,
       nullif(faction, '') AS faction,
       count(DISTINCT (device_id, ts)) AS nb_positions, count(DISTINCT device_id) AS active_devices
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM timely)
GROUP BY ALL
