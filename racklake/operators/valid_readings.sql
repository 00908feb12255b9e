SELECT message.*, coalesce(value < below OR value > above, false) AS is_anomaly
FROM {{decoded_messages}} AS message JOIN {{supported_sensors}} USING (sensor_type)
WHERE is_complete AND event_time IS NOT NULL AND unit = expected_unit AND value BETWEEN low AND high
