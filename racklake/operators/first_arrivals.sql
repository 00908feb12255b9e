SELECT * FROM curated_history
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_source, sensor_type, event_timestamp_ms
    ORDER BY ingestion_time, topic, partition_id, message_offset)
