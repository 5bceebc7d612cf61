WITH spans AS (
    SELECT ts AS on_at, least(ts + 60000, lead(ts) OVER (PARTITION BY device_id ORDER BY ts)) AS off_at
    FROM silver_positions
), pieces AS (
    SELECT day, greatest(on_at, day * 86400000) AS on_at, least(off_at, (day + 1) * 86400000) AS off_at
    FROM (
        SELECT *, unnest(generate_series(floor(on_at / 86400000)::BIGINT, floor((off_at - 1) / 86400000)::BIGINT))
                  AS day
        FROM spans
    )
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY day ORDER BY ts) AS level
    FROM (SELECT day, on_at AS ts, 1 AS change FROM pieces UNION ALL SELECT day, off_at, -1 FROM pieces)
)
SELECT epoch_ms(day * 86400000)::DATE AS date, max(level)::BIGINT AS peak_devices,
       first(ts ORDER BY level DESC, ts) AS peak_ts, sum(-change * ts)::BIGINT AS online_ms
FROM levels GROUP BY day
