SELECT 'position_readings' AS table_name, count(*) AS nb_rows FROM position_readings
UNION ALL SELECT 'position_messages', count(*) FROM position_messages
UNION ALL SELECT 'bronze_positions', count(*) FROM bronze_positions
UNION ALL SELECT 'alerts', count(*) FROM alerts
UNION ALL SELECT 'combat_results', count(*) FROM combat_results
UNION ALL SELECT 'archived_alerts', count(*) FROM archived_alerts
UNION ALL SELECT 'archived_combats', count(*) FROM archived_combats
