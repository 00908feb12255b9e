WITH items AS (
    SELECT request_id FROM {{answer_latest_requests}}
    UNION ALL SELECT request_id FROM {{answer_stats_requests}}
    UNION ALL SELECT request_id FROM {{answer_anomaly_requests}}
    UNION ALL SELECT request_id FROM read_requests, {{supported_sensors}} WHERE endpoint = 'sensors'
), counted AS (
    SELECT request_id, endpoint, status AS checked, coalesce(found, 0) AS found
    FROM read_requests
    JOIN {{validate_read_requests}} USING (request_id)
    LEFT JOIN (SELECT request_id, count(*) AS found FROM items GROUP BY ALL) USING (request_id)
)
SELECT request_id, endpoint,
       CASE WHEN checked = 200 AND found = 0 AND endpoint <> 'anomalies' THEN 404 ELSE checked END AS status,
       CASE WHEN checked <> 200 THEN 'refused' WHEN found > 0 THEN 'answered'
            WHEN endpoint = 'anomalies' THEN 'empty' ELSE 'not_found' END AS outcome,
       CASE WHEN checked = 200 THEN found::INT END AS item_count
FROM counted
