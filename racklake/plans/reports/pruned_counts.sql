-- The pruning report without its timings.
SELECT printf('sensor_type=%s, year=%d, month=%d', sensor_type, year, month) AS filter_description,
       (sum(rows) OVER ())::BIGINT AS unfiltered_count, rows AS filtered_count
FROM (
    SELECT sensor_type, year(event_time) AS year, month(event_time) AS month, count(*) AS rows
    FROM curated_history GROUP BY ALL
)
QUALIFY row_number() OVER (ORDER BY filtered_count DESC, sensor_type, year, month) = 1
UNION ALL
SELECT 'no-data', 0, 0 WHERE NOT EXISTS (FROM curated_history)
