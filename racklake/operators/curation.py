"""Decode messages into validated readings. All operators support both batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racklake.functions import rules
from racklake.functions.checks import all_checks_pass, first_failed_check
from racklake.functions.clock import MINUTE_MS, to_event_time, add_millis
from racklake.functions.payload import is_lenient_object, parse_lenient
from racklake.operators.columns import evaluate_once
from racklake.schemas import PAYLOAD_SCHEMA, READING_SCHEMA, Schema

CLOCK_TOLERANCE_MS = 10 * MINUTE_MS

# Maps each payload field to its output column name.
FIELD_COLUMNS = {
    "sensor": "sensor_type",
    "value": "value",
    "unit": "unit",
    "timestamp": "event_timestamp_ms",
    "source": "sensor_source",
    "anomaly": "producer_anomaly",
}


def decode(messages: DataFrame, extra_fields: Schema | None = None) -> DataFrame:
    """Add the payload fields and ``event_time`` to each message; unparseable values become null.

    ``extra_fields`` are optional payload fields to decode as well, keeping their original names.
    """
    fields = {**PAYLOAD_SCHEMA, **(extra_fields or {})}
    parsed = evaluate_once(
        messages, "payload", parse_lenient(F.col("raw_json"), fields)
    )
    columns = (
        f"payload.`{name}` AS `{FIELD_COLUMNS.get(name, name)}`" for name in fields
    )
    flattened = parsed.selectExpr("* EXCEPT (payload)", *columns)
    return flattened.withColumn(
        "event_time", to_event_time(F.col("event_timestamp_ms"))
    )


def is_complete() -> Column:
    """Return whether a decoded message has all six fields with the expected types."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in FIELD_COLUMNS.values())
    )


def _reading_checks() -> dict[str, Column]:
    return {
        "incomplete": is_complete(),
        "bad_time": F.col("event_time").isNotNull(),
        "unknown_sensor": rules.is_supported("sensor_type"),
        "wrong_unit": F.col("unit") == rules.expected_unit("sensor_type"),
        "implausible_value": rules.is_plausible("sensor_type"),
    }


def is_valid() -> Column:
    """Return whether a decoded message passes validation for the curated zone; never null."""
    return all_checks_pass(_reading_checks())


def reject_reason() -> Column:
    """Return the reason a decoded message fails validation, or null if it is valid."""
    raw_json = F.col("raw_json")
    return first_failed_check(
        {
            "empty": raw_json.rlike(r"\S"),
            "malformed": F.col("sensor_type").isNotNull() | is_lenient_object(raw_json),
            **_reading_checks(),
        }
    )


def flag_anomalies(decoded: DataFrame) -> DataFrame:
    """Add ``is_anomaly`` based on the value alone, ignoring the producer's anomaly flag."""
    return decoded.withColumn("is_anomaly", rules.is_anomalous("sensor_type"))


def decode_complete_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with all six fields, without checking plausibility."""
    return decode(messages).filter(is_complete())


def valid_readings(
    messages: DataFrame, extra_fields: Schema | None = None
) -> DataFrame:
    """Return valid readings with anomaly flags. Duplicates and late arrivals are retained."""
    valid = decode(messages, extra_fields).filter(is_valid())
    return flag_anomalies(valid).select(*READING_SCHEMA, *(extra_fields or {}))


def is_future_dated(tolerance_ms: int = CLOCK_TOLERANCE_MS) -> Column:
    """Return whether event time exceeds ingestion time by over ``tolerance_ms`` (clock skew)."""
    return F.col("event_time") > add_millis("ingestion_time", tolerance_ms)
