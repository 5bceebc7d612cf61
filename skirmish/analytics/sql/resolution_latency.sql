WITH raised AS (
    SELECT ts, device_a, device_b, floor(epoch_us(min(created_at)) / 1000)::BIGINT AS alert_ms
    FROM (FROM alerts UNION ALL BY NAME FROM archived_alerts) GROUP BY ALL
), answered AS (
    SELECT ts, device_a, device_b, floor(epoch_us(min(created_at)) / 1000)::BIGINT AS result_ms
    FROM (FROM combat_results UNION ALL BY NAME FROM archived_combats) GROUP BY ALL
), ranked AS (
    SELECT epoch_ms(ts)::DATE AS date, result_ms - alert_ms AS latency,
           100 * row_number() OVER (PARTITION BY date ORDER BY latency) / count(*) OVER (PARTITION BY date) AS reached
    FROM raised JOIN answered USING (ts, device_a, device_b)
)
SELECT date, count(*) AS nb_alerts, min(latency) FILTER (reached >= 50) AS p50_ms,
       min(latency) FILTER (reached >= 95) AS p95_ms, min(latency) FILTER (reached >= 99) AS p99_ms,
       max(latency) AS max_ms, avg((latency <= 300000)::INT) AS on_time_share
FROM ranked
GROUP BY date
