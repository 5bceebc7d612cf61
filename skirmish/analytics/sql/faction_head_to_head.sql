SELECT faction, opponent, count(*) FILTER (won) AS nb_wins, count(*) FILTER (NOT won) AS nb_losses,
       nb_wins / count(*) AS win_rate, max(ts) AS last_ts
FROM (
    SELECT ts, winner_faction AS faction, loser_faction AS opponent, true AS won FROM silver_combats
    UNION ALL SELECT ts, loser_faction, winner_faction, false FROM silver_combats
)
WHERE faction <> opponent GROUP BY faction, opponent
