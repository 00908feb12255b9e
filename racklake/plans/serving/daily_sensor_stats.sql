SELECT sensor_type, event_time::DATE::VARCHAR AS day,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS observation_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM curated_history
WHERE sensor_type IN ('temperature', 'humidity', 'pressure')
  AND event_time >= (SELECT max(ingestion_time) - INTERVAL 168 HOUR FROM curated_history)
GROUP BY ALL
