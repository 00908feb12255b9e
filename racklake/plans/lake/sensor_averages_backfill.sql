SELECT sensor_type, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS observation_count, count(*) FILTER (is_anomaly) AS anomaly_count,
       'sensor_averages' AS use_case, year(window_start)::INT AS year, month(window_start)::INT AS month
FROM curated_history
GROUP BY sensor_type, window_start
