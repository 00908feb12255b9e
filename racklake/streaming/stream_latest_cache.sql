SELECT sensor_source, sensor_type, event_timestamp_ms, value, unit, is_anomaly,
       topic, partition_id, message_offset
FROM {{valid_readings}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_source, sensor_type
    ORDER BY (event_timestamp_ms, ingestion_time, topic, partition_id, message_offset) DESC)
