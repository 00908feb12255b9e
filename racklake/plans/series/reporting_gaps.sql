WITH intervals AS (
    SELECT sensor_source, sensor_type,
           lag(end_ms) OVER (PARTITION BY sensor_source, sensor_type ORDER BY end_ms) AS start_ms,
           end_ms, end_ms - start_ms AS gap_ms
    FROM (SELECT DISTINCT sensor_source, sensor_type, event_timestamp_ms AS end_ms FROM curated_history)
    QUALIFY start_ms IS NOT NULL
), rhythms AS (
    SELECT sensor_source, sensor_type, list_sort(list(gap_ms))[(count(*) + 1) // 2] AS usual_ms
    FROM intervals GROUP BY sensor_source, sensor_type HAVING count(*) >= 10
)
SELECT * FROM intervals JOIN rhythms USING (sensor_source, sensor_type)
WHERE gap_ms > greatest(3 * usual_ms, 300000)
