SELECT sensor_source, sensor_type, date_trunc('hour', event_time) AS hour_start,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS observation_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM curated_history
WHERE event_time::DATE < (SELECT max(ingestion_time)::DATE - 7 FROM curated_history)
GROUP BY ALL
