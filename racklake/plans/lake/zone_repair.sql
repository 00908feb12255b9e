WITH damaged AS (
    SELECT topic, partition_id, message_offset, ingestion_time, sensor_source, sensor_type, value,
           unit, event_timestamp_ms, event_time, producer_anomaly, is_anomaly
    FROM lake_curated
), mended AS (
    SELECT topic, partition_id, message_offset, ingestion_time, sensor_source, sensor_type, value,
           unit, event_timestamp_ms, event_time, producer_anomaly, is_anomaly
    FROM {{implied_readings}}
    UNION
    FROM damaged ANTI JOIN lake_raw USING (topic, partition_id, message_offset)
), states AS (
    SELECT *, 'before' AS state FROM damaged
    UNION ALL SELECT *, 'after' FROM mended
    UNION ALL SELECT *, 'added' FROM (FROM mended EXCEPT ALL FROM damaged)
    UNION ALL SELECT *, 'removed' FROM (FROM damaged EXCEPT ALL FROM mended)
)
SELECT sensor_type, event_time::DATE AS day,
       count(*) FILTER (state = 'before') AS rows_before,
       count(*) FILTER (state = 'added') AS added_count,
       count(*) FILTER (state = 'removed') AS removed_count,
       count(*) FILTER (state = 'after') AS rows_after,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, event_time)) FILTER (state = 'after') AS window_count,
       count(*) FILTER (state = 'after' AND is_anomaly) AS anomaly_count,
       avg(value) FILTER (state = 'after') AS mean_value
FROM states
GROUP BY ALL
