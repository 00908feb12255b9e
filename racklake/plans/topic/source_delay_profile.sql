WITH arrivals AS (
    SELECT sensor_source, floor(epoch_us(ingestion_time) / 1000)::BIGINT - event_timestamp_ms AS delay,
           event_timestamp_ms < max(event_timestamp_ms) OVER (
               PARTITION BY sensor_source, sensor_type ORDER BY epoch_us(ingestion_time)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_overtaken
    FROM (SELECT DISTINCT * FROM curated_history)
)
SELECT sensor_source, count(*) AS reading_count, min(delay) AS min_delay_ms,
       list_sort(list(delay))[(50 * count(*) + 99) // 100] AS median_delay_ms,
       list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_delay_ms,
       max(delay) AS max_delay_ms, count(*) FILTER (is_overtaken) AS out_of_order_count
FROM arrivals
GROUP BY sensor_source
