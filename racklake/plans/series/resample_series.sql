WITH spans AS (
    SELECT sensor_source, sensor_type, event_timestamp_ms AS start_ms, value AS start_value,
           lead(event_timestamp_ms) OVER series AS end_ms, lead(value) OVER series AS end_value
    FROM {{first_arrivals}}
    WINDOW series AS (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms)
), points AS (
    SELECT *, (floor(start_ms / 900000)::BIGINT + step) * 900000 AS grid_ms
    FROM spans, range(5) AS steps (step)
)
SELECT sensor_source, sensor_type, to_timestamp(grid_ms // 1000) AS grid_time,
       start_value + coalesce((end_value - start_value) * (grid_ms - start_ms) / (end_ms - start_ms), 0)
           AS value,
       grid_ms > start_ms AS is_interpolated
FROM points
WHERE grid_ms = start_ms OR (grid_ms > start_ms AND grid_ms < end_ms AND end_ms - start_ms <= 3600000)
