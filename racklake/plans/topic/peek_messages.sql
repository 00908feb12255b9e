SELECT topic,
       (row_number() OVER (PARTITION BY topic ORDER BY partition_id, message_offset))::INT AS place,
       partition_id, message_offset, message_key, raw_json
FROM sensor_messages
QUALIFY place <= 20
