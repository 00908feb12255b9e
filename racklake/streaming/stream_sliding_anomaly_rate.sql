WITH readings AS {{valid_readings}}
SELECT split_part(sensor_source, '-rack-', 1) AS site, sensor_type,
       time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(15 * step) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS observation_count, count(*) FILTER (is_anomaly) AS anomaly_count,
       100 * anomaly_count / observation_count AS anomaly_rate_percent
FROM readings, range(4) AS steps (step)
GROUP BY site, sensor_type, window_start
HAVING observation_count >= 4 AND 2 * anomaly_count >= observation_count
   AND window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM readings)
