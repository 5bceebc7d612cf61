WITH visits AS (
    SELECT DISTINCT device_id, arrival_date, min(arrival_date) OVER (PARTITION BY device_id) AS debut
    FROM delayed WHERE device_id IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS date
    FROM visits
)
SELECT date, count(DISTINCT device_id) FILTER (arrival_date = date) AS active_1d,
       count(DISTINCT device_id) FILTER (arrival_date > date - 7) AS active_7d,
       count(DISTINCT device_id) FILTER (arrival_date > date - 28) AS active_28d,
       count(DISTINCT device_id) FILTER (debut = date) AS new_devices
FROM calendar JOIN visits ON arrival_date <= date GROUP BY date
