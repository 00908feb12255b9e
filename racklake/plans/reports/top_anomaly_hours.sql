SELECT strftime(event_time, '%Y-%m-%d %H:00:00') AS hour_utc,
       count(*) FILTER (is_anomaly) AS anomaly_count, count(*) AS observation_count
FROM curated_history
GROUP BY ALL
ORDER BY anomaly_count DESC, observation_count DESC, hour_utc
LIMIT 5
