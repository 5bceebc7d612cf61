SELECT faction, row_number() OVER (PARTITION BY faction ORDER BY nb_wins DESC, nb_losses, device_id)::INT AS place,
       device_id, nb_wins, nb_losses, nb_beaten
FROM (
    SELECT faction, device_id, count(*) FILTER (won) AS nb_wins, count(*) FILTER (NOT won) AS nb_losses,
           count(DISTINCT opponent) FILTER (won) AS nb_beaten
    FROM duels GROUP BY ALL
)
WHERE nb_wins > 0 QUALIFY place <= 10
