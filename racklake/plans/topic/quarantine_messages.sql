SELECT topic, partition_id, message_offset,
       CASE WHEN regexp_full_match(coalesce(raw_json, ''), '[\t-\r ]*') THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN NOT is_complete THEN 'incomplete'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN expected_unit IS NULL THEN 'unknown_sensor'
            WHEN unit <> expected_unit THEN 'wrong_unit'
            WHEN value NOT BETWEEN low AND high THEN 'implausible_value' END AS reason,
       message_key, raw_json, ingestion_time
FROM {{decoded_messages}} LEFT JOIN {{supported_sensors}} USING (sensor_type)
WHERE reason IS NOT NULL
