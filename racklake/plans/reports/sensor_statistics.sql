SELECT sensor_type, avg(value) AS global_mean, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value, 100 * avg(is_anomaly::INT) AS anomaly_rate_percent,
       count(*) AS observation_count
FROM curated_history
GROUP BY ALL
