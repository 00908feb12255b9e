SELECT sensor_type, expected_unit IS NOT NULL AS is_supported, count(unit) AS message_count,
       count(DISTINCT sensor_source) AS source_count, list_sort(list_distinct(list(unit))) AS units,
       max(ingestion_time) AS last_seen
FROM (FROM {{decoded_messages}} WHERE is_complete)
FULL JOIN {{supported_sensors}} USING (sensor_type)
GROUP BY ALL
