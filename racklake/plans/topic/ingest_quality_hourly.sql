SELECT topic, date_trunc('hour', message.ingestion_time) AS hour_start, count(*) AS message_count,
       count(*) FILTER (message.is_complete) AS complete_count,
       count(reading.is_anomaly) AS valid_count,
       count(*) FILTER (message.message_key IS NULL) AS null_key_count,
       count(*) FILTER (message.is_complete AND message.message_key <> message.sensor_type)
           AS wrong_key_count,
       100 * (message_count - valid_count) / message_count AS reject_percent
FROM {{decoded_messages}} AS message
LEFT JOIN {{valid_readings}} AS reading USING (topic, partition_id, message_offset)
GROUP BY topic, hour_start
