SELECT mart, date, faction, hour, is_weekend, total
FROM (
    SELECT 'positions_per_faction_day' AS mart, date, faction, count(*) AS total
    FROM silver_positions GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'activity_per_hour' AS mart, hour(event_time)::INT AS hour, count(DISTINCT device_id) AS total
    FROM silver_positions GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'volume_by_day_type' AS mart, isodow(date) >= 6 AS is_weekend, count(*) AS total
    FROM silver_positions GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'faction_ranking' AS mart, winner_faction AS faction, count(*) AS total
    FROM silver_combats GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'combat_history' AS mart, date, count(*) AS total FROM silver_combats GROUP BY ALL
)
