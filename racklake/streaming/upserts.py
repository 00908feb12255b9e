"""Streaming jobs that incrementally update stored tables and accept arbitrarily late readings.

A watermark would evict old keys, so the target table itself serves as the state. Each batch is
reduced to one row per key and merged with only the affected part of the table.
"""

from pyspark.sql import DataFrame, SparkSession

from racklake.functions.clock import utc_date
from racklake.operators.curation import valid_readings
from racklake.operators.joins import Lookup
from racklake.operators.windows import add_summaries, window_averages
from racklake.plans.lake.duplicates import first_copies
from racklake.schemas import (
    ARRIVAL_ORDER,
    POSITION_KEY,
    READING_KEY,
    SERIES_KEY,
    WINDOW_AVERAGE_SCHEMA,
    reading_columns,
)
from racklake.sources.snapshots import Draft, SnapshotStore, Table
from racklake.sources.tables import TABLES, read_messages
from racklake.sources.topics import replay_in_batches
from racklake.sources.workspace import new_scratch_path
from racklake.streaming.runner import Sink, run_job, run_on_retained_log, store_sink
from racklake.streaming.state import KeyedState, TimedState

REPLAY_BATCHES = 3

DEDUP_STATE = TimedState(
    "first_copies", TABLES["curated_history"], "event_timestamp_ms"
)
LATEST_READINGS = KeyedState(
    Table(
        "latest_readings",
        reading_columns(
            *READING_KEY, "value", "unit", "is_anomaly", *POSITION_KEY, "ingestion_time"
        ),
    ),
    keys=SERIES_KEY,
    order=["event_timestamp_ms", *ARRIVAL_ORDER],
)
LIVE_AVERAGES = Table(
    "live_averages", {**WINDOW_AVERAGE_SCHEMA, "day": "date"}, ("day",)
)


def deduplication_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Append deduplicated readings to the store, keeping the first arrival of each."""
    return [
        store_sink(
            "deduplication", valid_readings(messages), root, _append_new_readings
        )
    ]


def latest_cache_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Keep the latest reading per series in the store, by event time."""
    return [
        store_sink("latest", valid_readings(messages), root, LATEST_READINGS.update)
    ]


def live_average_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Upsert five-minute averages, including open windows and corrections from late data."""
    return [store_sink("averages", valid_readings(messages), root, _upsert_averages)]


def _append_new_readings(draft: Draft, readings: DataFrame) -> None:
    with Lookup.held(first_copies(readings)) as incoming:
        stored_keys = DEDUP_STATE.read_near(draft, incoming.rows).select(*READING_KEY)
        duplicate_keys = stored_keys.join(incoming.hinted(), READING_KEY, "semi")
        DEDUP_STATE.append(
            draft, incoming.rows.join(duplicate_keys, READING_KEY, "anti")
        )


def _upsert_averages(draft: Draft, readings: DataFrame) -> None:
    updates = window_averages(readings).withColumn("day", utc_date("window_start"))
    draft.upsert(LIVE_AVERAGES, updates, add_summaries)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's valid readings, deduplicated to the first arrival of each."""
    root = run_on_retained_log(spark, data_dir, deduplication_sinks)
    deduplicated = SnapshotStore(spark, root).read(DEDUP_STATE.table)
    return deduplicated.select(
        *READING_KEY, "value", "is_anomaly", *POSITION_KEY, "ingestion_time"
    )


def stream_latest_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid reading for each series in the message stream."""
    root = run_on_retained_log(spark, data_dir, latest_cache_sinks)
    return LATEST_READINGS.read(SnapshotStore(spark, root).snapshot()).drop(
        "ingestion_time"
    )


def stream_averages_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the messages in several batches and return the upserted five-minute averages."""
    log = replay_in_batches(read_messages(spark, data_dir), REPLAY_BATCHES)
    root = new_scratch_path(spark, "live-averages")
    run_job(live_average_sinks, log.stream(spark), root)
    return SnapshotStore(spark, root).read(LIVE_AVERAGES).drop("day")
