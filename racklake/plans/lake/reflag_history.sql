SELECT DISTINCT topic, partition_id, message_offset, reading.sensor_type, value, event_time, rule_id,
       if(is_anomaly, 'anomalous', 'normal') AS old_status,
       CASE WHEN unit <> rule_unit OR value < plausible_low OR value > plausible_high
                THEN 'implausible'
            WHEN value < anomaly_below OR value > anomaly_above THEN 'anomalous'
            ELSE 'normal' END AS new_status
FROM curated_history AS reading
ASOF JOIN {{effective_rules}} AS rule
    ON reading.sensor_type = rule.sensor_type AND event_time >= valid_from
WHERE old_status <> new_status
