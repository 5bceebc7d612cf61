SELECT epoch_ms(ts)::DATE AS date, count(DISTINCT (ts, device_a, device_b)) AS nb_combats
FROM combat_results GROUP BY ALL
