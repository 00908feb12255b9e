WITH deviations AS (
    SELECT *, mean - median(mean) OVER peers AS deviation
    FROM {{hourly_means}}
    WINDOW peers AS (PARTITION BY site, sensor_type, hour_start)
    QUALIFY count(*) OVER peers >= 3
)
SELECT sensor_source, sensor_type, site, count(*) AS hour_count, avg(deviation) AS mean_deviation,
       avg(abs(deviation)) AS mean_abs_deviation, max(abs(deviation)) AS max_abs_deviation
FROM deviations
GROUP BY ALL
