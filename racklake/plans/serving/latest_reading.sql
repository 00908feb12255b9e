SELECT topic, sensor_type, coalesce(event_timestamp_ms, 0) AS timestamp_ms, value,
       partition_id, message_offset, message_key, raw_json
FROM {{decoded_messages}} SEMI JOIN {{topic_tail}} USING (topic, partition_id, message_offset)
WHERE sensor_type IN ('temperature', 'humidity', 'pressure')
QUALIFY 1 = row_number() OVER (
    PARTITION BY topic, sensor_type ORDER BY (timestamp_ms, message_offset, partition_id) DESC)
