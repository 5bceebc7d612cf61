SELECT dow, hour, dow IN (1, 7) AS is_weekend, count(*) AS nb_alerts,
       (sum(count(*)) OVER (PARTITION BY hour))::BIGINT AS hour_alerts, count(DISTINCT date) AS nb_dates
FROM (SELECT date, (dayofweek(date) + 1)::INT AS dow, hour(event_time)::INT AS hour FROM silver_alerts)
GROUP BY dow, hour
