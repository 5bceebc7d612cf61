WITH numbered AS (
    SELECT *, count(*) FILTER (NOT won) OVER (PARTITION BY device_id ORDER BY ts, device_a, device_b) AS losses
    FROM duels
), streaks AS (
    SELECT device_id, losses, count(*) AS bouts, count(*) FILTER (won) AS wins, min(ts) FILTER (won) AS start_ts
    FROM numbered GROUP BY ALL
)
SELECT device_id, sum(bouts)::BIGINT AS nb_duels, sum(wins)::BIGINT AS nb_wins, max(wins) AS longest_streak,
       first(start_ts ORDER BY wins DESC, losses) AS streak_start_ts, last(wins ORDER BY losses) AS current_streak
FROM streaks GROUP BY device_id
