SELECT request_id, sensor_type, sensor_source, event_timestamp_ms, value, unit, is_anomaly,
       topic, partition_id, message_offset
FROM {{validate_read_requests}}
JOIN read_requests USING (request_id)
JOIN {{valid_readings}} USING (sensor_type)
WHERE endpoint = 'latest' AND ingestion_time <= requested_at
  AND event_time <= ingestion_time + INTERVAL 10 MINUTE
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id
    ORDER BY (event_timestamp_ms, ingestion_time, topic, partition_id, message_offset) DESC)
