"""The single source of truth for sensor rules, and the checks generated from them.

Curation, submission validation and lookups all use ``SENSOR_RULES``, so adding a sensor type only
requires one new entry. Each check takes the name of the sensor type column.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SensorRule:
    """A sensor's unit, plausible range (inclusive) and anomaly thresholds (exclusive)."""

    unit: str
    plausible_low: float
    plausible_high: float
    anomaly_below: float | None = None
    anomaly_above: float | None = None


# Supported sensor types with their units, physical ranges and anomaly thresholds.
SENSOR_RULES = {
    "temperature": SensorRule("C", -40.0, 85.0, anomaly_above=35.0),
    "humidity": SensorRule("%", 0.0, 100.0, anomaly_above=90.0),
    "pressure": SensorRule(
        "hPa", 870.0, 1100.0, anomaly_below=990.0, anomaly_above=1030.0
    ),
}
SUPPORTED_SENSORS = list(SENSOR_RULES)


def _case_by_sensor(sensor_col: str, to_sql: Callable[[SensorRule], str]) -> Column:
    """Build a CASE expression from ``to_sql(rule)`` per sensor; null for unsupported sensors."""
    cases = " ".join(
        f"WHEN '{name}' THEN {to_sql(rule)}" for name, rule in SENSOR_RULES.items()
    )
    return F.expr(f"CASE {sensor_col} {cases} END")


def is_supported(sensor_col: str) -> Column:
    """Return whether the column exactly matches a supported sensor type; never null."""
    return F.col(sensor_col).isin(SUPPORTED_SENSORS).eqNullSafe(True)


def expected_unit(sensor_col: str) -> Column:
    """Return the required unit for the sensor type."""
    return _case_by_sensor(sensor_col, lambda rule: f"'{rule.unit}'")


def is_plausible(sensor_col: str) -> Column:
    """Return whether ``value`` is within the sensor's physical range. NaN is never plausible."""
    return _case_by_sensor(
        sensor_col,
        lambda rule: f"value >= {rule.plausible_low} AND value <= {rule.plausible_high}",
    )


def is_anomalous(sensor_col: str) -> Column:
    """Return whether ``value`` breaches an anomaly threshold, ignoring the producer's own flag."""

    def build_threshold_predicate(rule: SensorRule) -> str:
        thresholds = {"<": rule.anomaly_below, ">": rule.anomaly_above}
        conditions = [
            f"value {op} {limit}"
            for op, limit in thresholds.items()
            if limit is not None
        ]
        return " OR ".join(conditions) or "false"

    return _case_by_sensor(sensor_col, build_threshold_predicate)
