-- The published outbox rows without their JSON text, whose spelling is free.
SELECT send_id, topic, sensor AS message_key,
       row_number() OVER (PARTITION BY topic, sensor ORDER BY send_id) AS key_sequence,
       sensor, value, unit, timestamp_ms, source, anomaly
FROM producer_outbox
WHERE send_state IN ('pending', 'failed')
