SELECT request_id, event_time::DATE AS day,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS observation_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM {{validate_read_requests}}
JOIN read_requests USING (request_id)
JOIN curated_history USING (sensor_type)
WHERE epoch_us(requested_at) - epoch_us(event_time) BETWEEN 0 AND day_count * 86400000000
GROUP BY ALL
