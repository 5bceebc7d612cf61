SELECT event_date, arrival_date, (arrival_date - event_date)::INT AS days_late, count(*) AS nb_readings,
       count(DISTINCT device_id) AS nb_devices, max(delay_ms) AS max_delay_ms,
       sum(count(*)) OVER (PARTITION BY event_date ORDER BY arrival_date)
           / sum(count(*)) OVER (PARTITION BY event_date) AS complete_share
FROM (SELECT *, epoch_ms(ts)::DATE AS event_date FROM delayed WHERE ts IS NOT NULL)
GROUP BY event_date, arrival_date
