SELECT sensor_type, day,
       (row_number() OVER (PARTITION BY sensor_type, day
           ORDER BY anomaly_count DESC, observation_count DESC, sensor_source))::INT AS place,
       sensor_source, anomaly_count, observation_count,
       anomaly_count / sum(anomaly_count) OVER (PARTITION BY sensor_type, day) AS anomaly_share
FROM (
    SELECT sensor_type, event_time::DATE AS day, sensor_source,
           count(*) FILTER (is_anomaly) AS anomaly_count, count(*) AS observation_count
    FROM curated_history GROUP BY ALL HAVING anomaly_count > 0
)
QUALIFY place <= 5
