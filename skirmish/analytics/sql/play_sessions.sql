WITH gaps AS (
    SELECT device_id, ts, ts - lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS pause FROM silver_positions
), numbered AS (
    SELECT *, if(pause <= 300000, pause, 0) AS gap,
           1 + count(*) FILTER (pause > 300000) OVER (PARTITION BY device_id ORDER BY ts) AS session_no
    FROM gaps
)
SELECT device_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS nb_readings,
       max(gap) AS longest_gap_ms, sum(greatest(round(gap / 15000) - 1, 0))::BIGINT AS nb_missed
FROM numbered GROUP BY ALL
