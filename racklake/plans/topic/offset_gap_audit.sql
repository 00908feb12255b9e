SELECT topic, partition_id, lag(message_offset) OVER log + 1 AS first_missing,
       message_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
       lag(ingestion_time) OVER log AS arrived_before, ingestion_time AS arrived_after
FROM sensor_messages
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY message_offset)
QUALIFY missing_count > 0
