WITH states AS (
    SELECT false AS is_after, device_id, ts, nullif(faction, '') AS faction
    FROM delayed d
    WHERE device_id IS NOT NULL AND ts IS NOT NULL AND arrival_date < (SELECT max(arrival_date) FROM delayed)
    QUALIFY row_number() OVER (
        PARTITION BY device_id, ts
        ORDER BY latitude NULLS FIRST, longitude NULLS FIRST, nullif(d.faction, '') NULLS FIRST
    ) = 1
    UNION ALL SELECT true, device_id, ts, faction FROM silver_positions
)
SELECT mart, date, faction, hour, is_weekend, total_before, total_after
FROM (
    SELECT 'positions_per_faction_day' AS mart, epoch_ms(ts)::DATE AS date, faction,
           count(*) FILTER (NOT is_after) AS total_before, count(*) FILTER (is_after) AS total_after
    FROM states GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'activity_per_hour' AS mart, hour(epoch_ms(ts))::INT AS hour,
           count(DISTINCT device_id) FILTER (NOT is_after) AS total_before,
           count(DISTINCT device_id) FILTER (is_after) AS total_after
    FROM states GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'volume_by_day_type' AS mart, isodow(epoch_ms(ts)) >= 6 AS is_weekend,
           count(*) FILTER (NOT is_after) AS total_before, count(*) FILTER (is_after) AS total_after
    FROM states GROUP BY ALL
)
