SELECT sensor_source, hour_start, heat.mean AS temperature, damp.mean AS humidity,
       hour_start::DATE < (SELECT max(ingestion_time)::DATE - 2 FROM curated_history) AS is_past
FROM {{hourly_means}} AS heat JOIN {{hourly_means}} AS damp USING (sensor_source, hour_start)
WHERE heat.sensor_type = 'temperature' AND damp.sensor_type = 'humidity'
