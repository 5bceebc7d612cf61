SELECT * FROM bronze_positions
