SELECT 'alerts' AS table_name, count(*) AS nb_rows FROM archived_alerts
UNION ALL SELECT 'combats', 0
