SELECT sensor_source, sensor_type, event_timestamp_ms, value,
       count(*) OVER baseline AS baseline_count, avg(value) OVER baseline AS baseline_mean,
       (value - baseline_mean) / nullif(stddev_samp(value) OVER baseline, 0) AS z_score
FROM {{first_arrivals}}
WINDOW baseline AS (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms
                    RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 12 AND min(value) OVER baseline < max(value) OVER baseline
    AND abs(z_score) > 4
