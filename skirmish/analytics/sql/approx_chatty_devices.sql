SELECT arrival_date AS date, device_id, count(*) AS nb_readings,
       (sum(count(*)) OVER (PARTITION BY arrival_date))::BIGINT AS day_readings
FROM delayed WHERE device_id IS NOT NULL
GROUP BY arrival_date, device_id
QUALIFY nb_readings * 200 >= day_readings
