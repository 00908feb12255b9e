WITH positions AS (
    SELECT sensor_type, event_time::DATE AS day, topic, partition_id, message_offset,
           count(is_implied) AS expected, count(*) - count(is_implied) AS found
    FROM (SELECT *, true AS is_implied FROM {{implied_readings}} UNION ALL BY NAME FROM lake_curated)
    GROUP BY ALL
), windows AS (
    SELECT sensor_type, window_start::DATE AS day, 0 AS expected, 0 AS found, observation_count
    FROM lake_consumption
)
SELECT sensor_type, day, sum(expected)::BIGINT AS expected_count, sum(found)::BIGINT AS curated_count,
       sum(greatest(expected - found, 0))::BIGINT AS missing_count,
       sum(greatest(found - expected, 0))::BIGINT AS surplus_count,
       (sum(found) - coalesce(sum(observation_count), 0))::BIGINT AS unaveraged_count
FROM (FROM positions UNION ALL BY NAME FROM windows)
GROUP BY ALL
