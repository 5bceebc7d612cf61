WITH credible AS (
    SELECT * FROM delayed WHERE device_id IS NOT NULL AND delay_ms >= -600000
), last_report AS (
    SELECT device_id, min(ts) OVER (PARTITION BY device_id) AS first_ts, ts AS last_ts, faction, status
    FROM credible
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY ts DESC, faction NULLS FIRST, status NULLS FIRST
    ) = 1
), last_fix AS (
    SELECT device_id, ts AS fix_ts, latitude, longitude
    FROM credible WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, latitude, longitude) = 1
)
SELECT * FROM last_report LEFT JOIN last_fix USING (device_id)
