SELECT sensor_source, sensor_type, event_timestamp_ms, value, is_anomaly,
       topic, partition_id, message_offset, ingestion_time, copy_count, has_conflict
FROM {{first_arrivals}}
JOIN (
    SELECT sensor_source, sensor_type, event_timestamp_ms,
           count(*) AS copy_count, count(DISTINCT value) > 1 AS has_conflict
    FROM curated_history GROUP BY ALL
) USING (sensor_source, sensor_type, event_timestamp_ms)
