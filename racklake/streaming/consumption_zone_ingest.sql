SELECT *, 'sensor_averages' AS use_case,
       year(window_start)::INT AS year, month(window_start)::INT AS month
FROM {{stream_averages_upsert}}
WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM {{valid_readings}})
