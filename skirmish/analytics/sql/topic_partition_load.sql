WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY ingest_date, topic, msg_partition, msg_key) AS of_key,
           count(*) OVER (PARTITION BY ingest_date, topic) AS of_topic
    FROM bronze_positions
)
SELECT ingest_date AS date, topic, msg_partition, count(*) AS nb_messages,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS nb_bytes,
       first(msg_key ORDER BY of_key DESC, msg_key NULLS FIRST) AS top_key,
       max(of_key) / count(*) AS top_key_share, count(*) / max(of_topic) AS topic_share
FROM sent
GROUP BY ALL
