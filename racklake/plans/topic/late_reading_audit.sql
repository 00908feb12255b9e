SELECT topic, partition_id, message_offset, sensor_source, sensor_type, event_time,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       max(event_time) OVER (ORDER BY floor(epoch(ingestion_time) / 20)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS watermark
FROM {{valid_readings}}
QUALIFY window_end <= watermark
