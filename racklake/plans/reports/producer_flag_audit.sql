SELECT sensor_source, count(*) AS observation_count,
       count(*) FILTER (is_anomaly AND producer_anomaly) AS confirmed_count,
       count(*) FILTER (is_anomaly AND NOT producer_anomaly) AS missed_count,
       count(*) FILTER (producer_anomaly AND NOT is_anomaly) AS false_alarm_count,
       100 * (missed_count + false_alarm_count) / observation_count AS disagreement_percent,
       100 * missed_count / nullif(confirmed_count + missed_count, 0) AS missed_percent
FROM curated_history
GROUP BY sensor_source
