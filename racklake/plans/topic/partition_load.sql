WITH counted AS (
    SELECT *, date_trunc('minute', ingestion_time) AS minute_start,
           count(*) OVER (PARTITION BY topic) AS in_topic,
           count(*) OVER (PARTITION BY topic, partition_id, minute_start) AS in_minute,
           count(message_key) OVER (PARTITION BY topic, partition_id, message_key) AS with_key
    FROM sensor_messages
)
SELECT topic, partition_id, count(*) AS message_count, count(*) / max(in_topic) AS topic_share,
       coalesce(sum(strlen(raw_json)), 0)::BIGINT AS payload_bytes,
       first(minute_start ORDER BY in_minute DESC, minute_start) AS peak_minute,
       max(in_minute) AS peak_count,
       first(message_key ORDER BY with_key DESC, message_key) AS top_key
FROM counted
GROUP BY ALL
