SELECT topic, partition_id, message_offset, sensor_source, message.sensor_type, value, unit,
       event_time, rule_id,
       coalesce(value < anomaly_below OR value > anomaly_above, false) AS is_anomaly
FROM {{decode_messages}} AS message
ASOF JOIN {{effective_rules}} AS rule
    ON message.sensor_type = rule.sensor_type AND event_time >= valid_from
WHERE unit = rule_unit AND value BETWEEN plausible_low AND plausible_high
