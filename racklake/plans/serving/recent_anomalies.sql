SELECT sensor_filter,
       (row_number() OVER (PARTITION BY sensor_filter
           ORDER BY reading.event_time DESC, message_offset DESC, partition_id, topic))::INT AS place,
       sensor_type, value, unit, strftime(event_time, '%Y-%m-%dT%H:%M:%S+00:00') AS event_time,
       sensor_source, producer_anomaly, is_anomaly,
       year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day
FROM curated_history AS reading
JOIN (VALUES (''), ('temperature'), ('humidity'), ('pressure')) AS filters (sensor_filter)
    ON sensor_filter IN ('', sensor_type)
WHERE is_anomaly
QUALIFY place <= 50
