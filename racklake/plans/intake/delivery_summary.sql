SELECT run_id, count(*) AS sent,
       count(*) FILTER (send_state = 'delivered') AS delivered,
       count(*) FILTER (send_state = 'failed') AS failed,
       count(*) FILTER (anomaly) AS anomaly_count,
       [{'sensor': tally.key, 'sent': tally.value::BIGINT}
           FOR tally IN list_sort(map_entries(histogram(sensor)))] AS per_sensor,
       coalesce((list({'sensor': sensor, 'ack_partition': ack_partition, 'ack_offset': ack_offset}
           ORDER BY send_id) FILTER (send_state = 'delivered'))[:10], []) AS delivery_sample
FROM producer_outbox
WHERE send_state IN ('delivered', 'failed')
GROUP BY run_id
