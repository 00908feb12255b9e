WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
                       regexp_replace(body, '"(\\.|[^"\\])*"|[\s:,\[](NaN|-?Infinity)', ' 0', 'g'),
                       '(?i)nan|inf|,\s*[\]}]')
                   THEN body END AS object
    FROM reading_submissions
), entries AS (
    SELECT submission_id, entry.key, entry.type AS kind, entry.value ->> '$' AS text,
           regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped
    FROM objects, json_each(object) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY submission_id, entry.key)
), fields AS (
    SELECT submission_id, list(key) AS keys,
           max(text) FILTER (key = 'sensor' AND kind = 'VARCHAR') AS sensor,
           max(CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                    WHEN regexp_full_match(stripped, '(?i)[+-]?(nan|inf|infinity)') THEN 'inf'::DOUBLE
                    WHEN regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN TRY_CAST(stripped AS DOUBLE) END) FILTER (key = 'value') AS value,
           max(stripped) FILTER (key = 'source' AND kind = 'VARCHAR') AS source,
           max(text) FILTER (key = 'unit') AS unit,
           max(CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::BIGINT
                    WHEN kind LIKE '%BIGINT' THEN TRY_CAST(text AS BIGINT) END)
               FILTER (key = 'timestamp') AS sent_ms
    FROM entries
    GROUP BY ALL
)
SELECT *, CASE
    WHEN NOT regexp_matches(coalesce(content_type, ''), '(?i)^\s*application/([^;]*\+)?json\s*(;|$)')
        THEN 'content_type'
    WHEN object IS NULL THEN 'body'
    WHEN NOT list_has_all(coalesce(keys, []), ['sensor', 'value', 'source']) THEN 'required'
    WHEN sensor IS NULL THEN 'sensor_text'
    WHEN sensor_type IS NULL THEN 'sensor'
    WHEN value IS NULL THEN 'numeric'
    WHEN value NOT BETWEEN low AND high THEN 'range'
    WHEN coalesce(source, '') = '' THEN 'source'
    WHEN 'unit' IN keys AND unit IS DISTINCT FROM expected_unit THEN 'unit'
    WHEN 'timestamp' IN keys AND sent_ms IS NULL THEN 'timestamp'
    END AS failed_check
FROM objects
LEFT JOIN fields USING (submission_id)
LEFT JOIN {{supported_sensors}} ON sensor = sensor_type
