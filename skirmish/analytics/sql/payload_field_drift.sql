SELECT field_name, json_type, count(*) AS nb_messages, min(ingest_date) AS first_date,
       max(ingest_date) AS last_date,
       field_name IN ('ts', 'latitude', 'longitude') AND json_type = 'number'
           OR field_name IN ('deviceId', 'faction', 'status') AND json_type = 'string' AS expected
FROM (
    SELECT ingest_date, field.key AS field_name,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS json_type
    FROM decoded, json_each(body) field WHERE origin = 'bronze'
)
GROUP BY field_name, json_type
