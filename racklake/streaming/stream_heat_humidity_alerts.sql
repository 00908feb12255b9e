WITH readings AS {{valid_readings}}
SELECT topic, partition_id, message_offset, sensor_source, event_time, value AS temperature
FROM readings AS hot
WHERE sensor_type = 'temperature' AND value > 35 AND EXISTS (
    SELECT 1 FROM readings AS humid
    WHERE humid.sensor_type = 'humidity' AND humid.value > 90
      AND humid.sensor_source = hot.sensor_source
      AND abs(epoch(humid.event_time) - epoch(hot.event_time)) <= 1800)
