WITH readings AS (
    SELECT sensor_source, sensor_type, event_timestamp_ms AS ms, value FROM {{first_arrivals}}
)
SELECT sensor_source, heat.ms AS event_timestamp_ms, heat.value AS temperature,
       if(heat.ms - damp.ms <= 3600000, damp.value, NULL) AS humidity,
       if(heat.ms - damp.ms <= 3600000, heat.ms - damp.ms, NULL) AS humidity_age_ms,
       if(heat.ms - air.ms <= 3600000, air.value, NULL) AS pressure,
       if(heat.ms - air.ms <= 3600000, heat.ms - air.ms, NULL) AS pressure_age_ms
FROM (FROM readings WHERE sensor_type = 'temperature') AS heat
ASOF LEFT JOIN (FROM readings WHERE sensor_type = 'humidity') AS damp USING (sensor_source, ms)
ASOF LEFT JOIN (FROM readings WHERE sensor_type = 'pressure') AS air USING (sensor_source, ms)
