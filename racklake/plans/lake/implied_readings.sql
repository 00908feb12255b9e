-- The valid readings of the stored lake's raw zone, each position once.
WITH sensor_messages AS (SELECT DISTINCT * FROM lake_raw)
SELECT * FROM {{valid_readings}}
