WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest([device_a, device_b]) AS device_id, unnest([device_b, device_a]) AS other
    FROM archived_combats WHERE device_a <> device_b
), reached AS (
    SELECT device_id, device_id AS origin FROM edges
    UNION
    SELECT other, origin FROM reached JOIN edges USING (device_id) WHERE origin < other
)
SELECT device_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size, nb_rivals
FROM (SELECT device_id, min(origin) AS network_id FROM reached GROUP BY ALL)
JOIN (SELECT device_id, count(*) AS nb_rivals FROM edges GROUP BY ALL) USING (device_id)
