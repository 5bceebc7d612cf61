SELECT *, epoch_ms(ts)::DATE AS ingest_date FROM alerts
