WITH flows AS (
    SELECT floor(from_latitude * 1000)::BIGINT AS from_y, floor(from_longitude * 1000)::BIGINT AS from_x,
           floor(latitude * 1000)::BIGINT AS to_y, floor(longitude * 1000)::BIGINT AS to_x,
           count(*) AS nb_moves, count(DISTINCT device_id) AS nb_devices
    FROM steps WHERE ts - from_ts <= 60000 AND (from_y <> to_y OR from_x <> to_x)
    GROUP BY ALL
)
SELECT f.*, f.nb_moves - coalesce(back.nb_moves, 0) AS net_moves
FROM flows f LEFT JOIN flows back
  ON back.from_y = f.to_y AND back.from_x = f.to_x AND back.to_y = f.from_y AND back.to_x = f.from_x
