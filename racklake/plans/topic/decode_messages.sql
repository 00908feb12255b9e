SELECT topic, partition_id, message_offset, sensor_type, value, unit, event_timestamp_ms,
       sensor_source, producer_anomaly, event_time
FROM {{decoded_messages}}
WHERE is_complete
