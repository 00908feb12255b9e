SELECT sensor_source, ingestion_time AS silent_since,
       lead(ingestion_time) OVER (PARTITION BY sensor_source ORDER BY ingestion_time) AS resumed_at
FROM {{valid_readings}}
QUALIFY coalesce(resumed_at, max(ingestion_time) OVER ()) > silent_since + INTERVAL 2 HOUR
