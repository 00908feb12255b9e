WITH days AS (
    SELECT sensor_source, sensor_type, event_time::DATE AS day, avg(value) AS mean
    FROM curated_history
    WHERE (SELECT max(ingestion_time)::DATE FROM curated_history) - event_time::DATE BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT sensor_source, sensor_type, count(*)::INT AS day_count,
       min(day) AS first_day, max(day) AS last_day,
       regr_slope(mean, since_last) AS slope_per_day, regr_intercept(mean, since_last) AS fitted_last
FROM (SELECT *, day - max(day) OVER (PARTITION BY sensor_source, sensor_type) AS since_last FROM days)
GROUP BY ALL
HAVING day_count >= 3
