WITH pairs AS {{hourly_climate_pairs}}, models AS (
    SELECT sensor_source, avg(temperature) AS mean_t, avg(humidity) AS mean_h,
           var_samp(temperature) AS var_t, var_samp(humidity) AS var_h,
           covar_samp(temperature, humidity) AS covar
    FROM pairs
    WHERE is_past
    GROUP BY ALL
    HAVING count(*) >= 24 AND sqrt(least(var_t, var_h)) >= 0.001
       AND abs(covar) <= 0.999 * sqrt(var_t * var_h)
)
SELECT sensor_source, hour_start, temperature, humidity,
       (var_h * (temperature - mean_t) ^ 2 + var_t * (humidity - mean_h) ^ 2
           - 2 * covar * (temperature - mean_t) * (humidity - mean_h))
           / (var_t * var_h - covar ^ 2) AS score,
       score > 13.8 AS is_outlier
FROM pairs JOIN models USING (sensor_source)
WHERE NOT is_past
