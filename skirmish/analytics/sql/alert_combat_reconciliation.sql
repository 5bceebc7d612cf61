SELECT ts, device_a, device_b,
       count(DISTINCT id) FILTER (winner_faction IS NULL) AS nb_alerts,
       count(DISTINCT id) FILTER (winner_faction IS NOT NULL) AS nb_combats,
       count(DISTINCT winner_faction) AS nb_winners,
       CASE WHEN nb_combats = 0 THEN 'unresolved' WHEN nb_alerts = 0 THEN 'orphan'
            WHEN nb_winners > 1 THEN 'disputed' WHEN nb_combats > nb_alerts THEN 'surplus'
            WHEN nb_combats < nb_alerts THEN 'short' ELSE 'matched' END AS state
FROM (
    FROM alerts UNION ALL BY NAME FROM archived_alerts
    UNION ALL BY NAME FROM combat_results UNION ALL BY NAME FROM archived_combats
)
GROUP BY ts, device_a, device_b
