SELECT date, count(*) AS nb_combats FROM silver_combats GROUP BY ALL
