WITH hours AS (
    SELECT row_number() OVER (ORDER BY anomaly_count DESC, observation_count DESC, hour_utc) AS line,
           hour_utc AS label, COLUMNS(* EXCLUDE (hour_utc))::DOUBLE
    FROM {{top_anomaly_hours}}
), types AS (
    SELECT row_number() OVER (ORDER BY sensor_type) AS line,
           sensor_type AS label, COLUMNS(* EXCLUDE (sensor_type))::DOUBLE
    FROM {{sensor_statistics}}
), days AS (
    SELECT row_number() OVER (ORDER BY day_utc) AS line,
           day_utc::VARCHAR AS label, COLUMNS(* EXCLUDE (day_utc))::DOUBLE
    FROM {{temperature_daily_evolution}}
), pruning AS (
    SELECT 1 AS line, filter_description AS label, COLUMNS(* EXCLUDE (filter_description))::DOUBLE
    FROM {{pruned_counts}}
)
SELECT * REPLACE (line::INT AS line) FROM (
    SELECT 'top_anomaly_hours' AS report, * FROM hours
        UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (line, label))))
    UNION ALL SELECT 'sensor_statistics', * FROM types
        UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (line, label))))
    UNION ALL SELECT 'temperature_daily_evolution', * FROM days
        UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (line, label))))
    UNION ALL SELECT 'partition_pruning_report', * FROM pruning
        UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (line, label))))
)
