SELECT zone, folder, count(*) AS row_count
FROM (
    SELECT 'raw' AS zone, 'source=kafka/topic=' || topic
               || strftime(ingestion_time, '/year=%Y/month=%m/day=%d/hour=%H') AS folder
    FROM sensor_messages
    UNION ALL
    SELECT 'curated', printf('domain=iot/sensor_type=%s/year=%04d/month=%02d/day=%02d',
                             sensor_type, year, month, day)
    FROM {{curated_zone_ingest}}
    UNION ALL
    SELECT 'consumption', printf('use_case=sensor_averages/sensor_type=%s/year=%04d/month=%02d',
                                 sensor_type, year, month)
    FROM {{consumption_zone_ingest}}
)
GROUP BY ALL
