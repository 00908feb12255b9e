-- What each folder of the curated zone holds, and from how many arrival days.
SELECT sensor_type, year(event_time)::INT AS year, month(event_time)::INT AS month,
       day(event_time)::INT AS day, count(*) AS row_count,
       count(DISTINCT (topic, partition_id, message_offset)) AS position_count,
       count(*) FILTER (is_anomaly) AS anomaly_count, avg(value) AS mean_value,
       count(DISTINCT ingestion_time::DATE) AS arrival_days
FROM curated_history
GROUP BY ALL
