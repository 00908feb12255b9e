WITH published AS (
    FROM {{queued_readings}} UNION ALL BY NAME FROM {{accepted_submissions}}
), readings AS (
    SELECT sensor_type, value, is_anomaly FROM {{valid_readings}}
    UNION ALL
    SELECT sensor_type, value, coalesce(value < below OR value > above, false)
    FROM published JOIN {{supported_sensors}} ON sensor = sensor_type
    WHERE unit = expected_unit AND value BETWEEN low AND high AND anomaly IS NOT NULL
      AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999
)
SELECT sensor_type, avg(value) AS global_mean, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value, 100 * avg(is_anomaly::INT) AS anomaly_rate_percent,
       count(*) AS observation_count
FROM readings
GROUP BY ALL
