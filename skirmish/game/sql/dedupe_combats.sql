SELECT * FROM combat_results
QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1
