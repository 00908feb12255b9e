SELECT (rank() OVER (ORDER BY through_day))::INT AS version, through_day, count(*) AS raw_rows,
       count(event_time) AS curated_rows,
       count(DISTINCT (sensor_type, time_bucket(INTERVAL 5 MINUTE, event_time)))
           FILTER (event_time IS NOT NULL) AS consumption_rows,
       count(event_time) AS averaged_readings
FROM sensor_messages AS message
LEFT JOIN {{valid_readings}} USING (topic, partition_id, message_offset)
JOIN (SELECT DISTINCT ingestion_time::DATE AS through_day FROM sensor_messages)
    ON message.ingestion_time::DATE <= through_day
GROUP BY through_day
