SELECT * FROM archived_combats
UNION ALL SELECT *, epoch_ms(ts)::DATE FROM combat_results
