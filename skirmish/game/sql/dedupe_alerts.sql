SELECT * FROM alerts
QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY distance_m, id) = 1
