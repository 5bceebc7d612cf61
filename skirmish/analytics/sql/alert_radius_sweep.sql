SELECT radius_m, count(device_a) AS nb_alerts,
       count(DISTINCT (device_a, device_b)) FILTER (device_a IS NOT NULL) AS nb_pairs,
       len(list_distinct(list(device_a) || list(device_b))) AS nb_devices
FROM (SELECT unnest([10, 25, 50, 100, 200]) AS radius_m)
LEFT JOIN (FROM opposing_pairs WHERE origin = 'recording') ON distance_m < radius_m
GROUP BY radius_m
