SELECT winner_faction, count(*) AS nb_wins
FROM (
    SELECT min(if(ts % 2 = 0, faction_a, faction_b)) AS winner_faction
    FROM detected WHERE origin = 'recording' AND violation IS NULL
    GROUP BY ts, device_a, device_b
)
GROUP BY ALL
