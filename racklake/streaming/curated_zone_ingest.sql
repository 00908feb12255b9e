SELECT topic, partition_id, message_offset, sensor_type, value, unit, event_timestamp_ms,
       sensor_source, producer_anomaly, raw_json, message_key, ingestion_time, event_time, is_anomaly,
       'iot' AS domain, year(event_time)::INT AS year, month(event_time)::INT AS month,
       day(event_time)::INT AS day
FROM {{valid_readings}}
