SELECT *, epoch_ms(ts)::DATE AS ingest_date, epoch_ms(ts) AS event_time, epoch_ms(ts)::DATE AS date
FROM alerts
QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY distance_m, id) = 1
