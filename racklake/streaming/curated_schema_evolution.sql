SELECT topic, partition_id, message_offset, sensor_source, sensor_type, value, event_time,
       if(ingestion_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00', battery, NULL) AS battery,
       if(ingestion_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00', firmware, NULL) AS firmware
FROM {{valid_readings}}
