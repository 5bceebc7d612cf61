WITH spots AS (
    SELECT *, floor(ts / 15000) AS slot FROM fixes
    QUALIFY row_number() OVER (PARTITION BY device_id, floor(ts / 15000) ORDER BY ts) = 1
), both_on AS (
    SELECT a.device_id AS device_a, b.device_id AS device_b, epoch_ms(a.ts)::DATE AS date,
           metres(a, b) < 5 AS together
    FROM spots a JOIN spots b ON a.slot = b.slot AND a.device_id < b.device_id
)
SELECT device_a, device_b, count(*) FILTER (together) AS nb_together,
       count(DISTINCT date) FILTER (together) AS nb_dates, nb_together / count(*) AS together_share
FROM both_on GROUP BY device_a, device_b HAVING nb_together >= 8
