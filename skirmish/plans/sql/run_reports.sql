SELECT 'alerts_by_day_type' AS report, row_number() OVER (ORDER BY label)::INT AS place, label, total
FROM (SELECT if(isodow(epoch_ms(ts)) >= 6, 'weekend', 'weekday') AS label, count(*) AS total
      FROM silver_alerts GROUP BY ALL)
UNION ALL
SELECT 'positions_per_faction', row_number() OVER (ORDER BY count(*) DESC, faction NULLS FIRST)::INT AS place,
       faction, count(*)
FROM silver_positions GROUP BY faction QUALIFY place <= 20
UNION ALL
SELECT 'busiest_alert_hours', row_number() OVER (ORDER BY total DESC, hour)::INT AS place, hour::VARCHAR, total
FROM (SELECT hour(epoch_ms(ts)) AS hour, count(*) AS total FROM silver_alerts GROUP BY ALL) QUALIFY place <= 5
UNION ALL
SELECT 'top_factions', row_number() OVER (ORDER BY count(*) DESC, winner_faction)::INT AS place,
       winner_faction, count(*)
FROM silver_combats GROUP BY winner_faction QUALIFY place <= 20
