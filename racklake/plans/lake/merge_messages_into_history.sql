WITH merged AS (
    FROM (
        SELECT *, false AS is_new FROM curated_history
        UNION ALL BY NAME SELECT *, true AS is_new FROM {{valid_readings}}
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sensor_source, sensor_type, event_timestamp_ms
        ORDER BY is_new, ingestion_time, topic, partition_id, message_offset)
)
SELECT sensor_type, event_time::DATE AS day, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS inserted_count, count(*) AS rows_after,
       avg(value) AS mean_value, count(*) FILTER (is_anomaly) AS anomaly_count
FROM merged
GROUP BY ALL
