WITH marked AS (
    SELECT *, coalesce(lag(is_anomaly) OVER series
        AND event_timestamp_ms - lag(event_timestamp_ms) OVER series <= 3600000, false) AS continues
    FROM {{first_arrivals}}
    WINDOW series AS (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues)
        OVER (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms) AS episode
    FROM marked
    WHERE is_anomaly
)
SELECT sensor_source, sensor_type,
       min(event_timestamp_ms) AS start_ms, max(event_timestamp_ms) AS end_ms,
       count(*) AS reading_count, min(value) AS min_value, max(value) AS max_value,
       end_ms - start_ms >= 7200000 AS is_sustained
FROM numbered
GROUP BY sensor_source, sensor_type, episode
