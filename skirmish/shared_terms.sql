-- Terms that the SQL definitions of all packages can use.
-- metres(a, b) is shorthand for the haversine distance between two rows; catalog.py spells it out.
WITH payloads AS (
    SELECT 'topic' AS origin, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value,
           topic, msg_partition, msg_offset, kafka_ts,
           make_timestamp(epoch_us(kafka_ts))::DATE AS ingest_date
    FROM position_messages
    UNION ALL BY NAME
    SELECT 'bronze' AS origin, * FROM bronze_positions
),
objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END AS body
    FROM payloads
),
decoded AS (
    SELECT *,
           CASE WHEN json_type(body, '$.ts') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.ts' AS BIGINT) END AS ts,
           body ->> '$.deviceId' AS device_id,
           CASE WHEN json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(body ->> '$.latitude' AS DOUBLE) END AS latitude,
           CASE WHEN json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(body ->> '$.longitude' AS DOUBLE) END AS longitude,
           body ->> '$.faction' AS faction,
           body ->> '$.status' AS status
    FROM objects
),
reported AS (
    SELECT origin, ts, device_id, latitude, longitude, faction, status, kafka_ts AS arrival FROM decoded
    UNION ALL
    SELECT 'recording', ts, device_id, latitude, longitude, faction, status, received_at FROM position_readings
),
curated AS (
    SELECT origin, ts, epoch_ms(ts) AS event_time, epoch_ms(ts)::DATE AS date, device_id,
           nullif(faction, '') AS faction, status, latitude, longitude
    FROM reported r
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, device_id, ts
        ORDER BY latitude NULLS FIRST, longitude NULLS FIRST, nullif(r.faction, '') NULLS FIRST, status NULLS FIRST
    ) = 1
),
silver_positions AS (
    SELECT * EXCLUDE (origin) FROM curated WHERE origin = 'recording'
),
silver_alerts AS (
    SELECT *, epoch_ms(ts) AS event_time, epoch_ms(ts)::DATE AS date
    FROM archived_alerts
    QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY distance_m, id) = 1
),
silver_combats AS (
    SELECT *, epoch_ms(ts) AS event_time, epoch_ms(ts)::DATE AS date
    FROM archived_combats
    QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1
),
located AS (
    SELECT * FROM position_readings
    WHERE device_id IS NOT NULL AND ts IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
fixes AS (
    SELECT device_id, ts, latitude, longitude FROM located
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY latitude, longitude) = 1
),
faction_fixes AS (
    SELECT device_id, ts, latitude, longitude, faction,
           min(received_at) OVER (PARTITION BY device_id, ts) AS arrival
    FROM located WHERE faction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY latitude, longitude, faction) = 1
),
steps AS (
    SELECT b.*, a.ts AS from_ts, a.latitude AS from_latitude, a.longitude AS from_longitude,
           metres(a, b) AS distance_m, distance_m / ((b.ts - a.ts) / 1000) AS speed_mps
    FROM fixes b ASOF JOIN fixes a ON a.device_id = b.device_id AND a.ts < b.ts
),
arrivals AS (
    SELECT *, floor(epoch_us(arrival) / 15000000)::BIGINT * 15000 AS round_ms
    FROM reported WHERE isfinite(latitude) AND isfinite(longitude)
),
opposing_pairs AS (
    SELECT a.origin, epoch_ms(a.round_ms) AS round_start, greatest(a.ts, b.ts) AS ts,
           a.device_id AS device_a, b.device_id AS device_b, a.faction AS faction_a, b.faction AS faction_b,
           (a.latitude + b.latitude) / 2 AS latitude, (a.longitude + b.longitude) / 2 AS longitude,
           metres(a, b) AS distance_m
    FROM arrivals a JOIN arrivals b
      ON a.origin = b.origin AND a.round_ms = b.round_ms AND a.device_id < b.device_id AND a.faction <> b.faction
),
detected AS (
    SELECT *,
           CASE WHEN ts IS NULL THEN 'null_ts'
                WHEN length(device_a) > 64 OR length(device_b) > 64 THEN 'device_too_long'
                WHEN length(faction_a) > 32 OR length(faction_b) > 32 THEN 'faction_too_long' END AS violation
    FROM opposing_pairs WHERE distance_m < 50
),
decided AS (
    SELECT ts, device_a, device_b, faction_a, faction_b, faction_a = winner_faction AS a_won
    FROM silver_alerts JOIN silver_combats USING (ts, device_a, device_b)
    WHERE device_a <> device_b AND (faction_a = winner_faction) <> (faction_b = winner_faction)
),
duels AS (
    SELECT ts, device_a, device_b, device_a AS device_id, faction_a AS faction, device_b AS opponent, a_won AS won
    FROM decided
    UNION ALL
    SELECT ts, device_a, device_b, device_b, faction_b, device_a, NOT a_won FROM decided
),
delayed AS (
    SELECT *, floor(epoch_us(received_at) / 1000)::BIGINT - ts AS delay_ms,
           make_timestamp(epoch_us(received_at))::DATE AS arrival_date
    FROM position_readings
),
timely AS (
    SELECT * FROM delayed WHERE device_id IS NOT NULL AND abs(delay_ms) <= 600000
)
