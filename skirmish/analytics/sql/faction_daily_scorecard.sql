SELECT date, nullif(faction, '') AS faction, count(device_id) AS nb_positions,
       count(DISTINCT device_id) AS nb_devices, count(*) FILTER (role = 'alert') AS nb_alerts,
       count(*) FILTER (role = 'win') AS nb_wins, count(*) FILTER (role = 'loss') AS nb_losses,
       nb_wins / nullif(nb_devices, 0) AS wins_per_device
FROM (
    SELECT date, faction, device_id, 'position' AS role FROM silver_positions
    UNION ALL SELECT date, unnest([faction_a, faction_b]), NULL, 'alert' FROM silver_alerts
    UNION ALL SELECT date, winner_faction, NULL, 'win' FROM silver_combats
    UNION ALL SELECT date, loser_faction, NULL, 'loss' FROM silver_combats
)
GROUP BY 1, 2
