SELECT topic, partition_id, message_offset, message_key, raw_json, ingestion_time, 'kafka' AS source,
       year(ingestion_time)::INT AS year, month(ingestion_time)::INT AS month,
       day(ingestion_time)::INT AS day, hour(ingestion_time)::INT AS hour
FROM sensor_messages
