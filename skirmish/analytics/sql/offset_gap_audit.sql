SELECT topic, msg_partition, lag(msg_offset) OVER by_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS nb_missing,
       lag(min(kafka_ts)) OVER by_offset AS before_ts, min(kafka_ts) AS after_ts
FROM payloads
GROUP BY topic, msg_partition, msg_offset
WINDOW by_offset AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY nb_missing > 0
