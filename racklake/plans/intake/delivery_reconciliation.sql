SELECT send_id, run_id,
       CASE WHEN ack_partition IS NULL OR ack_offset IS NULL THEN 'no_position'
            WHEN ingestion_time IS NULL THEN 'lost'
            WHEN sensor = sensor_type AND sent.value = stored.value AND sent.unit = stored.unit
                AND timestamp_ms = event_timestamp_ms AND source = sensor_source
                AND anomaly = producer_anomaly THEN 'intact'
            ELSE 'damaged' END AS outcome,
       ingestion_time
FROM producer_outbox AS sent
LEFT JOIN {{decoded_messages}} AS stored
    ON sent.topic = stored.topic AND ack_partition = partition_id AND ack_offset = message_offset
WHERE send_state = 'delivered'
