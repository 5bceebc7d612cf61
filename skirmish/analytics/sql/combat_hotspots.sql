WITH placed AS (
    SELECT *, date_trunc('week', date)::DATE AS week_start,
           floor(latitude * 1000)::BIGINT AS cell_y, floor(longitude * 1000)::BIGINT AS cell_x
    FROM silver_combats WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, cell_y, cell_x)::INT AS place,
       cell_y, cell_x, count(*) AS nb_combats,
       len(list_distinct(list(device_a) || list(device_b))) AS nb_devices,
       first(winner_faction ORDER BY wins DESC, winner_faction) AS top_faction
FROM (SELECT *, count(*) OVER (PARTITION BY week_start, cell_y, cell_x, winner_faction) AS wins FROM placed)
GROUP BY week_start, cell_y, cell_x
QUALIFY place <= 10
