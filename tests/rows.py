"""Helpers for building test input rows and tables."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from racklake.sources.tables import TABLES, table_path

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
NEW_YEAR_MS = 1_767_225_600_000
UNITS = {"temperature": "C", "humidity": "%", "pressure": "hPa"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def from_epoch_ms(epoch_ms: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)


def payload(
    sensor="temperature", value=20.5, timestamp=NEW_YEAR_MS, **overrides
) -> str:
    """Build a JSON message payload with all fields populated."""
    fields = {
        "sensor": sensor,
        "value": value,
        "unit": UNITS.get(sensor, "ppm"),
        "timestamp": timestamp,
        "source": "site-a-rack-1",
        "anomaly": False,
    }
    return json.dumps({**fields, **overrides}, separators=(",", ":"))


def message(
    offset: int, raw_json: str | None, ingestion_ms: float = NEW_YEAR_MS, **overrides
) -> dict:
    """Build a message log row."""
    row = {
        "topic": "racks",
        "partition_id": 0,
        "message_offset": offset,
        "message_key": "temperature",
        "raw_json": raw_json,
        "ingestion_time": from_epoch_ms(ingestion_ms),
    }
    return {**row, **overrides}


def reading(offset: int, event_ms: int, value: float, **overrides) -> dict:
    """Build a history row, defaulting to a temperature reading with no ingestion delay."""
    row = {
        **message(offset, None, event_ms),
        "sensor_source": "site-a-rack-1",
        "sensor_type": "temperature",
        "value": float(value),
        "unit": UNITS.get(overrides.get("sensor_type", "temperature"), "ppm"),
        "event_timestamp_ms": event_ms,
        "event_time": from_epoch_ms(int(event_ms / SECOND) * SECOND),
        "producer_anomaly": False,
        "is_anomaly": value > 35,
    }
    return {**row, **overrides}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def read_parquet_bytes(folder: Path | str) -> dict[Path, bytes]:
    """Return the bytes of every Parquet file in a directory tree, keyed by path."""
    return {path: path.read_bytes() for path in Path(folder).rglob("*.parquet")}
