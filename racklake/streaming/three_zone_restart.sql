WITH readings AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           ingestion_time < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_early
    FROM {{valid_readings}}
), windows AS (
    SELECT sensor_type, window_start, count(*) AS counted
    FROM readings
    WHERE window_start + INTERVAL 7 MINUTE <= (SELECT max(event_time) FROM readings)
      AND (is_early OR coalesce(
          window_start + INTERVAL 7 MINUTE > (SELECT max(event_time) FROM readings WHERE is_early),
          true))
    GROUP BY ALL
)
SELECT zone, day, count(*) AS row_count, sum(counted)::BIGINT AS reading_count
FROM (
    SELECT 'raw' AS zone, ingestion_time::DATE AS day, 1 AS counted FROM sensor_messages
    UNION ALL SELECT 'curated', event_time::DATE, 1 FROM readings
    UNION ALL SELECT 'consumption', window_start::DATE, counted FROM windows
)
GROUP BY ALL
