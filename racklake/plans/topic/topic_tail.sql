SELECT topic, partition_id, message_offset, message_key, raw_json, ingestion_time
FROM sensor_messages
QUALIFY message_offset > max(message_offset) OVER (PARTITION BY topic, partition_id) - 200
