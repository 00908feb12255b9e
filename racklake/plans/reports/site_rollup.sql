SELECT sensor_type, event_time::DATE AS day, level, name,
       count(DISTINCT sensor_source) AS source_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS observation_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM (
    SELECT *, 'source' AS level, sensor_source AS name FROM curated_history
    UNION ALL SELECT *, 'site', split_part(sensor_source, '-rack-', 1) FROM curated_history
    UNION ALL SELECT *, 'fleet', '' FROM curated_history
)
GROUP BY ALL
