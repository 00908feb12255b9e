-- The published submissions without their JSON text, whose spelling is free.
SELECT submission_id, sensor AS message_key, sensor, printf('%.2f', value)::DOUBLE AS value,
       expected_unit AS unit,
       coalesce(sent_ms, floor(epoch_us(received_at) / 1000)::BIGINT) AS timestamp_ms,
       source, coalesce(value < below OR value > above, false) AS anomaly
FROM {{checked_submissions}}
WHERE failed_check IS NULL
