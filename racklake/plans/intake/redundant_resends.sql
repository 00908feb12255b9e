SELECT send_id, run_id, send_state, count(*) AS copy_count, min(ingestion_time) AS first_arrival
FROM producer_outbox AS send
JOIN {{decoded_messages}} AS message
  ON send.topic = message.topic AND sensor = sensor_type AND send.value = message.value
 AND send.unit = message.unit AND timestamp_ms = event_timestamp_ms AND source = sensor_source
 AND anomaly = producer_anomaly
WHERE send_state IN ('pending', 'failed')
GROUP BY ALL
