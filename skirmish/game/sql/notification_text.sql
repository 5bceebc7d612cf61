SELECT id AS alert_id,
       printf('%s (%s) met %s (%s) at %s m. Victory goes to %s.', device_a, faction_a, device_b, faction_b,
              coalesce(TRY_CAST(round(distance_m) AS BIGINT)::VARCHAR, '?'),
              if(ts % 2 = 0, faction_a, faction_b)) AS notification
FROM alerts
