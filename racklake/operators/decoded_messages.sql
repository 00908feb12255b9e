-- Every message with the payload fields that can be read from it.
-- DuckDB parses strictly, so single quotes and trailing text are mended first.
WITH mended AS (
    SELECT *, regexp_extract(
        CASE WHEN regexp_matches(raw_json, '^\s*\{\s*''') THEN replace(raw_json, '''', '"')
             ELSE raw_json END,
        '(?s)^\s*\{.*\}') AS text
    FROM sensor_messages
), objects AS (
    SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN text END AS object FROM mended
), entries AS (
    SELECT topic, partition_id, message_offset, entry.key, entry.type AS kind,
           entry.value ->> '$' AS text
    FROM objects, json_each(object) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY topic, partition_id, message_offset, entry.key)
), fields AS (
    SELECT topic, partition_id, message_offset,
           max(text) FILTER (key = 'sensor') AS sensor_type,
           max(TRY_CAST(text AS DOUBLE)) FILTER (key = 'value' AND (
               kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR text IN ('NaN', 'Infinity', '-Infinity')
           )) AS value,
           max(text) FILTER (key = 'unit') AS unit,
           max(TRY_CAST(text AS BIGINT)) FILTER (key = 'timestamp' AND kind LIKE '%BIGINT')
               AS event_timestamp_ms,
           max(text) FILTER (key = 'source') AS sensor_source,
           max(text = 'true') FILTER (key = 'anomaly' AND kind = 'BOOLEAN') AS producer_anomaly,
           max(TRY_CAST(text AS BIGINT)) FILTER (key = 'battery' AND kind LIKE '%BIGINT') AS battery,
           max(text) FILTER (key = 'firmware') AS firmware
    FROM entries
    GROUP BY ALL
)
SELECT * EXCLUDE (object),
       object IS NOT NULL AS is_object,
       sensor_type IS NOT NULL AND value IS NOT NULL AND unit IS NOT NULL
           AND event_timestamp_ms IS NOT NULL AND sensor_source IS NOT NULL
           AND producer_anomaly IS NOT NULL AS is_complete,
       CASE WHEN event_timestamp_ms BETWEEN -62135596800000 AND 253402300799999
            THEN to_timestamp(event_timestamp_ms // 1000) END AS event_time
FROM objects LEFT JOIN fields USING (topic, partition_id, message_offset)
