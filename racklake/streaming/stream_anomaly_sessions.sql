WITH anomalies AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY sensor_source ORDER BY event_time)
                  > INTERVAL 45 MINUTE AS follows_pause
    FROM {{valid_readings}}
    WHERE is_anomaly
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause)
                  OVER (PARTITION BY sensor_source ORDER BY event_time) AS burst
    FROM anomalies
)
SELECT sensor_source, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS anomaly_count,
       count(*) FILTER (sensor_type = 'temperature') AS temperature_count,
       count(*) FILTER (sensor_type = 'humidity') AS humidity_count,
       count(*) FILTER (sensor_type = 'pressure') AS pressure_count
FROM numbered
GROUP BY sensor_source, burst
HAVING last_time <= (SELECT max(event_time) - INTERVAL 47 MINUTE FROM anomalies)
