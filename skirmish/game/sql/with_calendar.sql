SELECT device_id, ts, hour(epoch_ms(ts))::INT AS hour, (dayofweek(epoch_ms(ts)) + 1)::INT AS dow,
       isodow(epoch_ms(ts)) >= 6 AS is_weekend
FROM position_readings
