SELECT * EXCLUDE (is_new), epoch_ms(ts)::DATE AS date,
       CASE WHEN NOT is_new THEN 'unchanged'
            WHEN bool_and(is_new) OVER (PARTITION BY ts, device_a, device_b) THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM (
    SELECT * EXCLUDE (ingest_date), false AS is_new FROM archived_combats
    UNION ALL SELECT *, true FROM combat_results
)
QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id, is_new) = 1
