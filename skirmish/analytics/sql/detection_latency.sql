WITH latencies AS (
    SELECT epoch_ms(ts)::DATE AS date, floor(epoch_us(min(created_at)) / 1000)::BIGINT - ts AS latency
    FROM (FROM alerts UNION ALL BY NAME FROM archived_alerts)
    GROUP BY ts, device_a, device_b
)
SELECT date, count(*) AS nb_alerts,
       list(latency ORDER BY latency)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(latency ORDER BY latency)[(count(*) * 95 + 99) // 100] AS p95_ms,
       list(latency ORDER BY latency)[(count(*) * 99 + 99) // 100] AS p99_ms,
       max(latency) AS max_ms, count(*) FILTER (latency <= 15000) / count(*) AS on_time_share
FROM latencies GROUP BY date
