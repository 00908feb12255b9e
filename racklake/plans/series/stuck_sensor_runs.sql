WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms)
        - row_number() OVER (PARTITION BY sensor_source, sensor_type, value ORDER BY event_timestamp_ms)
        AS run
    FROM {{first_arrivals}}
)
SELECT sensor_source, sensor_type, min(event_timestamp_ms) AS start_ms,
       max(event_timestamp_ms) AS end_ms, value, count(*) AS reading_count
FROM numbered
GROUP BY sensor_source, sensor_type, value, run
HAVING reading_count >= 5 AND end_ms - start_ms >= 7200000
