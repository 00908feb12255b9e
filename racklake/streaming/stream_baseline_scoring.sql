WITH of_series AS (
    SELECT sensor_source, sensor_type, avg(value) AS mean, stddev_samp(value) AS spread
    FROM curated_history GROUP BY ALL HAVING count(*) >= 30 AND min(value) < max(value)
), of_type AS (
    SELECT sensor_type, avg(value) AS mean, stddev_samp(value) AS spread
    FROM curated_history GROUP BY ALL HAVING count(*) >= 30 AND min(value) < max(value)
)
SELECT topic, partition_id, message_offset, sensor_source, sensor_type, value,
       if(of_series.mean IS NULL, 'type', 'series') AS baseline,
       coalesce((value - of_series.mean) / of_series.spread,
                (value - of_type.mean) / of_type.spread) AS z_score
FROM {{valid_readings}}
LEFT JOIN of_series USING (sensor_source, sensor_type)
LEFT JOIN of_type USING (sensor_type)
WHERE abs(z_score) > 3
