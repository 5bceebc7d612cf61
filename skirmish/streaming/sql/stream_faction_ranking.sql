SELECT winner_faction, count(*) AS nb_wins, max(ts) AS last_win_ts,
       row_number() OVER (ORDER BY count(*) DESC, winner_faction)::INT AS place
FROM (SELECT ts, arg_min(winner_faction, id) AS winner_faction FROM combat_results GROUP BY ts, device_a, device_b)
GROUP BY winner_faction
