WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(raw_json, '"(\\.|[^"\\])*"', '""', 'g'),
                                           '(?i)nan|inf|,\s*[\]}]')
                   THEN raw_json END AS object
    FROM sensor_messages
), entries AS (
    SELECT ingestion_time, entry.key AS field_name,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type
    FROM objects, json_each(object) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY topic, partition_id, message_offset, entry.key)
)
SELECT field_name, json_type, count(*) AS message_count,
       min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen,
       field_name IN ('sensor', 'value', 'unit', 'timestamp', 'source', 'anomaly') AS is_declared
FROM entries
GROUP BY ALL
