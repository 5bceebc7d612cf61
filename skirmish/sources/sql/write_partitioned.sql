SELECT * FROM silver_positions
