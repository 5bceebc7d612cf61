SELECT * FROM silver_alerts
