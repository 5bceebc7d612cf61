WITH raw AS (
    SELECT 'positions' AS lake_table, ingest_date, kafka_ts AS arrival, ts, device_id AS one, msg_key AS other,
           [device_id] AS devices
    FROM decoded WHERE origin = 'bronze'
    UNION ALL
    SELECT 'alerts', ingest_date, created_at, ts, device_a, device_b, [device_a, device_b] FROM archived_alerts
    UNION ALL
    SELECT 'combats', ingest_date, created_at, ts, device_a, device_b, [device_a, device_b] FROM archived_combats
), dormant AS (
    SELECT device FROM (SELECT unnest([one, other]) AS device, arrival FROM raw)
    WHERE device IS NOT NULL GROUP BY device
    HAVING epoch_us((SELECT max(arrival) FROM raw)) - epoch_us(max(arrival)) > 168 * 3600000000
), judged AS (
    SELECT *, NOT EXISTS (FROM dormant WHERE device = one OR device = other) AS stays FROM raw
)
SELECT 'bronze' AS zone, lake_table, ingest_date AS date, count(*) AS nb_before, count(*) FILTER (stays) AS nb_after
FROM judged GROUP BY ALL
UNION ALL
SELECT 'silver', lake_table, epoch_ms(ts)::DATE,
       count(DISTINCT (ts, devices)), count(DISTINCT (ts, devices)) FILTER (stays)
FROM judged WHERE ts IS NOT NULL AND one IS NOT NULL GROUP BY ALL
