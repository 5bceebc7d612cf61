SELECT ingest_date, count(*) AS nb_messages,
       count(*) FILTER (class = 'empty') AS nb_empty,
       count(*) FILTER (class = 'not_object') AS nb_not_object,
       count(*) FILTER (class = 'no_device') AS nb_no_device,
       count(*) FILTER (class = 'no_ts') AS nb_no_ts,
       count(*) FILTER (class = 'repeat') AS nb_repeats,
       count(*) FILTER (class = 'kept') AS nb_kept
FROM (
    SELECT ingest_date,
           CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
                WHEN body IS NULL THEN 'not_object'
                WHEN device_id IS NULL THEN 'no_device'
                WHEN ts IS NULL THEN 'no_ts'
                WHEN row_number() OVER (PARTITION BY device_id, ts ORDER BY ingest_date) = 1 THEN 'kept'
                ELSE 'repeat' END AS class
    FROM decoded WHERE origin = 'bronze'
)
GROUP BY ALL
