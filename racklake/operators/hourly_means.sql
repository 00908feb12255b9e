SELECT sensor_source, sensor_type, split_part(sensor_source, '-rack-', 1) AS site,
       date_trunc('hour', event_time) AS hour_start, avg(value) AS mean
FROM curated_history
GROUP BY ALL
