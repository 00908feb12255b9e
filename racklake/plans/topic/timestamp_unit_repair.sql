WITH units(sent_unit, preference, nanos) AS (
    VALUES ('milliseconds', 1, 1000000), ('seconds', 2, 1000000000),
           ('microseconds', 3, 1000), ('nanoseconds', 4, 1)
), choices AS (
    SELECT *, event_timestamp_ms::HUGEINT * nanos // 1000000 AS millis
    FROM {{decoded_messages}}, units
    WHERE is_complete AND abs(millis - epoch_ms(ingestion_time)) <= 90 * 86400000::BIGINT
    QUALIFY preference = min(preference) OVER (PARTITION BY topic, partition_id, message_offset)
)
SELECT topic, partition_id, message_offset, sensor_source, sensor_type, value,
       event_timestamp_ms AS sent_timestamp, sent_unit, millis::BIGINT AS event_timestamp_ms,
       to_timestamp(millis // 1000) AS event_time
FROM choices
WHERE sent_unit <> 'milliseconds'
