"""Main ingestion job, which writes one message stream to the raw, curated and consumption zones."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.operators.columns import union_all
from racklake.operators.curation import valid_readings
from racklake.operators.windows import closed_window_averages
from racklake.schemas import POSITION_KEY, SERIES_KEY, Schema
from racklake.sources.files import join_path
from racklake.sources.tables import read_messages
from racklake.sources.topics import FolderLog, MessageLog, open_retained_log
from racklake.sources.workspace import new_scratch_path
from racklake.sources.zones import CONSUMPTION, CURATED, RAW, ZONES, Zone
from racklake.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    Sink,
    balanced_write_settings,
    bounded_file_task_settings,
    run_sinks,
    small_state_settings,
)

# Optional payload fields that newer racks send.
DEVICE_FIELDS: Schema = {"battery": "bigint", "firmware": "string"}

# Default ingestion time at which the recovery and schema evolution simulations stop the job.
SIMULATION_STOP_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def zone_sink(
    zone: Zone, messages: DataFrame, lake_root: str, extra_fields: Schema | None = None
) -> Sink:
    """Build the sink that populates one zone from a message stream."""
    spark = messages.sparkSession
    df = messages if zone is RAW else valid_readings(messages, extra_fields)
    if zone is RAW or zone is CURATED:
        writer = zone.stream_writer(df, lake_root)
        return Sink(
            zone.name,
            writer,
            balanced_write_settings(spark),
            bounded_file_task_settings(spark),
        )
    writer = zone.stream_writer(closed_window_averages(df), lake_root)
    return Sink(zone.name, writer, small_state_settings(spark))


def run_zone_ingest(
    spark: SparkSession,
    source: MessageLog,
    topic: str | None,
    lake_root: str,
    checkpoint_root: str,
    trigger: str = DEFAULT_TRIGGER,
    duration_seconds: float = 0,
    zones: Sequence[Zone] = ZONES,
    extra_fields: Schema | None = None,
) -> None:
    """Stream a topic into the lake's zones; a duration of 0 runs until stopped.

    The raw zone stores every message, curated stores valid readings, and consumption stores their
    five-minute averages once the watermark closes a window. Each zone has its own checkpoint, so a
    zone that lags after a crash catches up independently. ``extra_fields`` may be added between runs.
    """
    messages = source.stream(spark, topic)
    sinks = [zone_sink(zone, messages, lake_root, extra_fields) for zone in zones]
    run_sinks(spark, sinks, checkpoint_root, trigger, duration_seconds)


def ingest_available_messages(
    spark: SparkSession,
    source: MessageLog,
    lake_root: str,
    zones: Sequence[Zone] = ZONES,
    extra_fields: Schema | None = None,
) -> None:
    """Ingest all available messages and stop, storing checkpoints under ``lake_root``."""
    checkpoint_root = join_path(lake_root, "_checkpoints")
    run_zone_ingest(
        spark,
        source,
        None,
        lake_root,
        checkpoint_root,
        AVAILABLE_NOW,
        0,
        zones,
        extra_fields,
    )


def count_rows_per_folder(spark: SparkSession, lake_root: str) -> DataFrame:
    """Count the rows in each leaf partition directory of the three zones."""
    return union_all(
        zone.read(spark, lake_root)
        .groupBy(*zone.folders)
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(zone.name).alias("zone"),
            zone.folder_name().alias("folder"),
            "row_count",
        )
        for zone in ZONES
    )


def count_rows_per_day(spark: SparkSession, lake_root: str) -> DataFrame:
    """Count each zone's rows and underlying readings per UTC day of the zone's time column."""
    return union_all(
        zone.read(spark, lake_root)
        .groupBy(F.lit(zone.name).alias("zone"), utc_date(zone.time).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(zone.readings_per_row()).alias("reading_count"),
        )
        for zone in ZONES
    )


def _ingest_zone(spark: SparkSession, data_dir: str, zone: Zone) -> DataFrame:
    lake_root = new_scratch_path(spark, "lake")
    ingest_available_messages(spark, open_retained_log(data_dir), lake_root, [zone])
    return zone.read(spark, lake_root)


def _split_by_arrival(
    messages: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before = F.col("ingestion_time") < cutoff
    return messages.filter(is_before), messages.filter(~is_before)


def simulate_recovery(
    messages: DataFrame, lake_root: str, cutoff: datetime = SIMULATION_STOP_TIME
) -> None:
    """Replay messages into a new lake, stopping twice to show that restarts lose no data.

    The first stop is clean. At the second, only the raw zone has the messages from ``cutoff`` onward.
    """
    spark = messages.sparkSession
    log = FolderLog(new_scratch_path(spark, "replay"))
    earlier_messages, later_messages = _split_by_arrival(messages, cutoff)
    log.extend(earlier_messages)
    ingest_available_messages(spark, log, lake_root)
    log.extend(later_messages)
    ingest_available_messages(spark, log, lake_root, [RAW])
    ingest_available_messages(spark, log, lake_root)


def simulate_schema_evolution(
    messages: DataFrame,
    lake_root: str,
    extra_fields: Schema,
    cutoff: datetime = SIMULATION_STOP_TIME,
) -> DataFrame:
    """Replay messages into a new curated zone, adding fields at ``cutoff``, and return its rows."""
    spark = messages.sparkSession
    log = FolderLog(new_scratch_path(spark, "replay"))
    earlier_messages, later_messages = _split_by_arrival(messages, cutoff)
    log.extend(earlier_messages)
    ingest_available_messages(spark, log, lake_root, [CURATED])
    log.extend(later_messages)
    ingest_available_messages(spark, log, lake_root, [CURATED], extra_fields)
    return CURATED.widened(extra_fields).read(spark, lake_root)


def raw_zone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message unchanged, partitioned by ingestion hour, and return the zone's rows."""
    return _ingest_zone(spark, data_dir, RAW)


def curated_zone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid readings partitioned by sensor type and event date, and return the zone's rows."""
    return _ingest_zone(spark, data_dir, CURATED)


def consumption_zone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the averages of all closed five-minute windows and return the zone's rows."""
    return _ingest_zone(spark, data_dir, CONSUMPTION)


def three_zone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into all three zones in one run and return row counts per partition directory."""
    lake_root = new_scratch_path(spark, "lake")
    ingest_available_messages(spark, open_retained_log(data_dir), lake_root)
    return count_rows_per_folder(spark, lake_root)


def three_zone_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per zone after two restarts, one with the raw zone ahead."""
    lake_root = new_scratch_path(spark, "lake")
    simulate_recovery(read_messages(spark, data_dir), lake_root)
    return count_rows_per_day(spark, lake_root)


def curated_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart curation with the device fields added, and read old and new files as one table."""
    lake_root = new_scratch_path(spark, "lake")
    curated_df = simulate_schema_evolution(
        read_messages(spark, data_dir), lake_root, DEVICE_FIELDS
    )
    return curated_df.select(
        *POSITION_KEY, *SERIES_KEY, "value", "event_time", *DEVICE_FIELDS
    )
