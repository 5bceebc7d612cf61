SELECT DISTINCT * FROM bronze_positions
