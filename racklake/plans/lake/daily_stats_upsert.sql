SELECT sensor_source, sensor_type, event_time::DATE AS day,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS observation_count, count(*) FILTER (is_anomaly) AS anomaly_count,
       stddev_samp(value) AS stddev_value
FROM (FROM curated_history UNION ALL BY NAME FROM {{valid_readings}})
GROUP BY ALL
