WITH factions AS (
    SELECT faction, count(*) AS total_positions FROM silver_positions GROUP BY ALL
), hours AS (
    SELECT hour(event_time) AS hour, count(DISTINCT device_id) AS active_devices
    FROM silver_positions GROUP BY ALL
), day_types AS (
    SELECT isodow(date) >= 6 AS is_weekend, count(*) AS nb_positions FROM silver_positions GROUP BY ALL
), winners AS (
    SELECT winner_faction, count(*) AS nb_wins FROM silver_combats GROUP BY ALL
)
SELECT to_json({
    positions_per_faction:
        (SELECT coalesce(list(r ORDER BY total_positions DESC, faction NULLS FIRST), []) FROM factions r),
    activity_per_hour: (SELECT coalesce(list(r ORDER BY hour), []) FROM hours r),
    volume_by_day_type: (SELECT coalesce(list(r ORDER BY is_weekend), []) FROM day_types r),
    faction_ranking: (SELECT coalesce(list(r ORDER BY nb_wins DESC, winner_faction), []) FROM winners r)
})::VARCHAR AS feed
