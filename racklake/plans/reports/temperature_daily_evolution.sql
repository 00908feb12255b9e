SELECT event_time::DATE AS day_utc, avg(value) AS mean_temperature,
       count(*) FILTER (is_anomaly) AS anomaly_count, count(*) AS observation_count
FROM curated_history
WHERE sensor_type = 'temperature'
GROUP BY ALL
