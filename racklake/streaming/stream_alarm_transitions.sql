WITH in_order AS (
    SELECT * FROM {{valid_readings}}
    QUALIFY coalesce(event_timestamp_ms > max(event_timestamp_ms) OVER (
        PARTITION BY sensor_source, sensor_type
        ORDER BY ingestion_time, topic, partition_id, message_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), settled AS (
    SELECT * FROM in_order
    WINDOW series AS (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms)
    QUALIFY is_anomaly = lag(is_anomaly) OVER series AND is_anomaly = lag(is_anomaly, 2) OVER series
)
SELECT sensor_source, sensor_type, event_timestamp_ms,
       if(is_anomaly, 'raised', 'cleared') AS transition, value
FROM settled
QUALIFY is_anomaly <> lag(is_anomaly, 1, false)
    OVER (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms)
