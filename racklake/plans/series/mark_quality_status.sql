SELECT DISTINCT topic, partition_id, message_offset,
       reading.sensor_source, reading.sensor_type, reading.event_timestamp_ms, reading.value,
       CASE WHEN original.value IS NULL THEN 'duplicate'
            WHEN is_sustained THEN 'suspect'
            WHEN reading.is_anomaly THEN 'anomalous'
            ELSE 'ok' END AS quality_status
FROM curated_history AS reading
LEFT JOIN {{first_arrivals}} AS original USING (topic, partition_id, message_offset)
LEFT JOIN {{anomaly_episodes}} AS episode
    ON episode.sensor_source = reading.sensor_source AND episode.sensor_type = reading.sensor_type
   AND reading.event_timestamp_ms BETWEEN start_ms AND end_ms
