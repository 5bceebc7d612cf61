SELECT * EXCLUDE (origin),
       CASE WHEN origin = 'bronze' THEN 'unchanged'
            WHEN count(*) OVER (PARTITION BY device_id, ts) = 2 THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM curated WHERE origin IN ('bronze', 'topic')
QUALIFY row_number() OVER (
    PARTITION BY device_id, ts
    ORDER BY latitude NULLS FIRST, longitude NULLS FIRST, faction NULLS FIRST, status NULLS FIRST, origin
) = 1
