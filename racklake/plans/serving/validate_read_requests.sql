WITH parsed AS (
    SELECT *, coalesce(sensor_arg IN ('temperature', 'humidity', 'pressure'), false) AS is_supported,
           TRY_CAST(regexp_extract(coalesce(days_arg, '7'), '^\s*([+-]?\d+)\s*$', 1) AS INT) AS days,
           TRY_CAST(regexp_extract(coalesce(limit_arg, '50'), '^\s*([+-]?\d+)\s*$', 1) AS INT) AS size
    FROM read_requests
)
SELECT request_id,
       CASE WHEN endpoint NOT IN ('sensors', 'latest', 'stats', 'anomalies') THEN 404
            WHEN endpoint IN ('latest', 'stats') AND NOT is_supported THEN 404
            WHEN endpoint = 'anomalies' AND sensor_arg <> '' AND NOT is_supported THEN 400
            WHEN endpoint = 'stats' AND coalesce(days, 0) NOT BETWEEN 1 AND 90 THEN 400
            WHEN endpoint = 'anomalies' AND coalesce(size, 0) NOT BETWEEN 1 AND 1000 THEN 400
            ELSE 200 END AS status,
       if(status = 200 AND endpoint <> 'sensors', nullif(sensor_arg, ''), NULL) AS sensor_type,
       if(status = 200 AND endpoint = 'stats', days, NULL) AS day_count,
       if(status = 200 AND endpoint = 'anomalies', size, NULL) AS row_limit
FROM parsed
