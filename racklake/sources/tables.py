"""Input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from racklake.schemas import (
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    WINDOW_AVERAGE_SCHEMA,
    Schema,
    arrow_schema,
    to_ddl,
)
from racklake.sources.files import join_path

TABLES: dict[str, Schema] = {
    "sensor_messages": MESSAGE_SCHEMA,
    "curated_history": {
        name: dtype for name, dtype in READING_SCHEMA.items() if name != "raw_json"
    },
    "reading_submissions": {
        "submission_id": "bigint",
        "received_at": "timestamp",
        "content_type": "string",
        "body": "string",
    },
    "producer_outbox": {
        "send_id": "bigint",
        "run_id": "bigint",
        "sensor": "string",
        "value": "double",
        "unit": "string",
        "timestamp_ms": "bigint",
        "source": "string",
        "anomaly": "boolean",
        "send_state": "string",
        "topic": "string",
        "ack_partition": "int",
        "ack_offset": "bigint",
    },
    "sink_commits": {
        "sink": "string",
        "batch_id": "bigint",
        "topic": "string",
        "partition_id": "int",
        "committed_at": "timestamp",
        "next_offset": "bigint",
    },
    "read_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "endpoint": "string",
        "sensor_arg": "string",
        "days_arg": "string",
        "limit_arg": "string",
    },
    "fault_labels": {
        "label_id": "bigint",
        "sensor_source": "string",
        "sensor_type": "string",
        "label_day": "date",
        "fault": "string",
    },
    "sensor_rules": {
        "rule_id": "bigint",
        "sensor_type": "string",
        "valid_from": "timestamp",
        "unit": "string",
        "plausible_low": "double",
        "plausible_high": "double",
        "anomaly_below": "double",
        "anomaly_above": "double",
    },
    # The three zones of an existing data lake, which may be inconsistent with each other.
    "lake_raw": MESSAGE_SCHEMA,
    "lake_curated": {
        name: dtype
        for name, dtype in READING_SCHEMA.items()
        if name not in ("raw_json", "message_key")
    },
    "lake_consumption": WINDOW_AVERAGE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained messages."""
    return read_table(spark, data_dir, "sensor_messages")


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated reading submissions."""
    return read_table(spark, data_dir, "reading_submissions")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated readings from previous weeks, including duplicates from redelivery."""
    return read_table(spark, data_dir, "curated_history")


def literal_table(
    spark: SparkSession, schema: Schema, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema(schema)))
