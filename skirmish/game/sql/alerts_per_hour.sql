SELECT hour(event_time)::INT AS hour, count(*) AS nb_alerts FROM silver_alerts GROUP BY ALL
