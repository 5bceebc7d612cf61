SELECT device_id, epoch_ms(ts)::DATE AS date, count(*) AS nb_fixes, count(from_ts) AS nb_steps,
       coalesce(sum(distance_m), 0) AS distance_m, coalesce(sum(ts - from_ts), 0)::BIGINT AS tracked_ms,
       max(speed_mps) AS max_speed_mps
FROM fixes LEFT JOIN (FROM steps WHERE ts - from_ts <= 60000 AND speed_mps <= 50) USING (device_id, ts)
GROUP BY ALL
