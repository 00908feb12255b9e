SELECT topic, message_key, sum(messages)::BIGINT AS message_count, count(*) AS partition_count,
       first(partition_id ORDER BY messages DESC, partition_id) AS home_partition,
       (sum(messages) - max(messages))::BIGINT AS stray_count
FROM (SELECT topic, message_key, partition_id, count(*) AS messages
      FROM sensor_messages WHERE message_key IS NOT NULL GROUP BY ALL)
GROUP BY ALL
