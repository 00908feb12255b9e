-- Supported sensor types with their units, physical ranges and anomaly limits.
SELECT * FROM (VALUES
    ('temperature', 'C', -40, 85, NULL, 35),
    ('humidity', '%', 0, 100, NULL, 90),
    ('pressure', 'hPa', 870, 1100, 990, 1030)
) AS limits (sensor_type, expected_unit, low, high, below, above)
