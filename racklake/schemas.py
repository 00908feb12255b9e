"""Schema definitions and key columns for messages, series and readings."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TOPIC_PARTITION = ["topic", "partition_id"]
POSITION_KEY = [*TOPIC_PARTITION, "message_offset"]
ARRIVAL_ORDER = ["ingestion_time", *POSITION_KEY]
SERIES_KEY = ["sensor_source", "sensor_type"]
READING_KEY = [*SERIES_KEY, "event_timestamp_ms"]

Schema = dict[str, str]

# The JSON payload sent by producers, with fields in serialization order.
PAYLOAD_SCHEMA: Schema = {
    "sensor": "string",
    "value": "double",
    "unit": "string",
    "timestamp": "bigint",
    "source": "string",
    "anomaly": "boolean",
}

MESSAGE_SCHEMA: Schema = {
    "topic": "string",
    "partition_id": "int",
    "message_offset": "bigint",
    "message_key": "string",
    "raw_json": "string",
    "ingestion_time": "timestamp",
}

READING_SCHEMA: Schema = {
    "topic": "string",
    "partition_id": "int",
    "message_offset": "bigint",
    "sensor_type": "string",
    "value": "double",
    "unit": "string",
    "event_timestamp_ms": "bigint",
    "sensor_source": "string",
    "producer_anomaly": "boolean",
    "raw_json": "string",
    "message_key": "string",
    "ingestion_time": "timestamp",
    "event_time": "timestamp",
    "is_anomaly": "boolean",
}

SUMMARY_SCHEMA: Schema = {
    "mean_value": "double",
    "min_value": "double",
    "max_value": "double",
    "observation_count": "bigint",
    "anomaly_count": "bigint",
}

WINDOW_AVERAGE_SCHEMA: Schema = {
    "sensor_type": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    **SUMMARY_SCHEMA,
}


def reading_columns(*names: str) -> Schema:
    """Return the subset of ``READING_SCHEMA`` for the named columns, in the order given."""
    return {name: READING_SCHEMA[name] for name in names}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers and ``from_json``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def arrow_schema(schema: Schema) -> pa.Schema:
    """Convert a schema to the Arrow schema that Spark uses to exchange data with Python."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
