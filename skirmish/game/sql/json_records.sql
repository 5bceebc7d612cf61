SELECT coalesce(to_json(list(day ORDER BY date))::VARCHAR, '[]') AS records
FROM (SELECT date, count(*) AS nb_combats FROM silver_combats GROUP BY ALL) day
