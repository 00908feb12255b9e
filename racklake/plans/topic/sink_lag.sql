SELECT sink, batch_id, topic, partition_id, committed_at, next_offset,
       max(message_offset) FILTER (ingestion_time <= committed_at) + 1 AS end_offset,
       greatest(end_offset - next_offset, 0) AS offset_lag
FROM sink_commits LEFT JOIN sensor_messages USING (topic, partition_id)
GROUP BY sink, batch_id, topic, partition_id, committed_at, next_offset
