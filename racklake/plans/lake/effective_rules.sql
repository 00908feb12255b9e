-- The rule versions that no correction has replaced.
SELECT * RENAME (unit AS rule_unit) FROM sensor_rules
QUALIFY rule_id = max(rule_id) OVER (PARTITION BY sensor_type, valid_from)
