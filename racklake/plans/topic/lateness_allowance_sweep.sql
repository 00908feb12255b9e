WITH readings AS (
    SELECT sensor_type, time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
           max(event_time) OVER (ORDER BY floor(epoch(ingestion_time) / 20)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM (SELECT DISTINCT * FROM curated_history)
    WHERE event_time <= ingestion_time + INTERVAL 10 MINUTE
)
SELECT sensor_type, allowance_minutes, count(*) AS reading_count,
       count(*) FILTER (window_end <= newest - to_minutes(allowance_minutes)) AS late_count,
       100 * late_count / reading_count AS late_percent
FROM readings, (VALUES (0), (2), (5), (15), (60), (360)) AS allowances (allowance_minutes)
GROUP BY sensor_type, allowance_minutes
