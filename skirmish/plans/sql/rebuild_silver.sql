SELECT silver_table, date, faction, count(*) AS nb_rows, min(ts) AS min_ts, max(ts) AS max_ts
FROM (
    SELECT 'positions' AS silver_table, date, faction, ts FROM curated WHERE origin = 'bronze'
    UNION ALL SELECT 'alerts', date, NULL, ts FROM silver_alerts
    UNION ALL SELECT 'combats', date, NULL, ts FROM silver_combats
)
GROUP BY ALL
