SELECT *, epoch_ms(ts) AS event_time, epoch_ms(ts)::DATE AS date FROM position_readings
