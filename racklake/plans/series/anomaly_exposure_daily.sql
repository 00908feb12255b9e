WITH holds AS (
    SELECT *, least(event_timestamp_ms + 3600000, lead(event_timestamp_ms)
        OVER (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms)) AS end_ms
    FROM {{first_arrivals}}
), parts AS (
    SELECT *, (floor(event_timestamp_ms / 86400000)::BIGINT + step) * 86400000 AS day_ms,
           least(end_ms, day_ms + 86400000) - greatest(event_timestamp_ms, day_ms) AS held
    FROM holds, range(2) AS steps (step)
)
SELECT sensor_source, sensor_type, epoch_ms(day_ms)::DATE AS day, sum(held)::BIGINT AS covered_ms,
       sum(held * is_anomaly::INT)::BIGINT AS anomalous_ms,
       sum(value * held) / sum(held) AS weighted_mean
FROM parts
WHERE held > 0
GROUP BY ALL
