WITH progress AS (
    SELECT topic, partition_id, max(next_offset) FILTER (sink = 'raw') AS raw,
           max(next_offset) FILTER (sink = 'curated') AS curated
    FROM sink_commits GROUP BY ALL
)
SELECT topic, partition_id, message_offset, is_anomaly IS NOT NULL AS is_valid,
       sensor_source, sensor_type, value, event_time, is_anomaly
FROM sensor_messages
JOIN progress USING (topic, partition_id)
LEFT JOIN {{valid_readings}} USING (topic, partition_id, message_offset)
WHERE message_offset < raw AND coalesce(message_offset >= curated, true)
