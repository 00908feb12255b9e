WITH trusted AS (
    SELECT * FROM {{valid_readings}} WHERE event_time <= ingestion_time + INTERVAL 10 MINUTE
)
SELECT sensor_type, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS observation_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM trusted
GROUP BY sensor_type, window_start
HAVING window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM trusted)
