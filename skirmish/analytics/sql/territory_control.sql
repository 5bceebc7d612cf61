WITH presence AS (
    SELECT epoch_ms(ts)::DATE AS date, floor(latitude * 1000)::BIGINT AS cell_y,
           floor(longitude * 1000)::BIGINT AS cell_x, faction,
           count(DISTINCT device_id) AS nb_devices, count(*) AS nb_fixes
    FROM faction_fixes GROUP BY ALL
), holders AS (
    SELECT date, cell_y, cell_x, first(faction ORDER BY nb_devices DESC, nb_fixes DESC, faction) AS holder,
           max(nb_devices) AS holder_devices, count(*) AS nb_factions
    FROM presence GROUP BY ALL
)
SELECT *, lag(holder) OVER (PARTITION BY cell_y, cell_x ORDER BY date) AS previous_holder FROM holders
