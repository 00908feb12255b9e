SELECT request_id,
       (row_number() OVER (PARTITION BY request_id
           ORDER BY event_time DESC, message_offset DESC, partition_id, topic))::INT AS place,
       sensor_source, reading.sensor_type, value, event_time
FROM {{validate_read_requests}} AS request
JOIN read_requests USING (request_id)
JOIN curated_history AS reading ON event_time <= requested_at
WHERE is_anomaly AND row_limit IS NOT NULL
  AND coalesce(request.sensor_type = reading.sensor_type, true)
QUALIFY place <= row_limit
