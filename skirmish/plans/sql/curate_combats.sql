SELECT * FROM silver_combats
