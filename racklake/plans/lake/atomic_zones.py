"""Commit all three zones atomically to one versioned store, so readers see a consistent snapshot."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.operators.columns import union_all
from racklake.operators.curation import valid_readings
from racklake.operators.windows import add_summaries, window_averages
from racklake.plans.lake.increments import (
    get_pending_days,
    mark_loaded,
    get_unloaded_messages,
)
from racklake.schemas import MESSAGE_SCHEMA, WINDOW_AVERAGE_SCHEMA
from racklake.sources.snapshots import Draft, Snapshot, SnapshotStore, folder_of_file
from racklake.sources.tables import literal_table, read_messages
from racklake.sources.workspace import new_scratch_path
from racklake.sources.zones import CONSUMPTION, CURATED, RAW, ZONES, Zone


def _write_raw(draft: Draft, messages: DataFrame, day: date) -> DataFrame:
    """Append a day's new messages to the raw zone and read them back."""
    new_folder = draft.append(
        RAW.table, RAW.with_folders(get_unloaded_messages(draft, messages, day))
    )
    return draft.store.read_folders(RAW.table, [new_folder]).select(*MESSAGE_SCHEMA)


def _merge_averages(stored: DataFrame, changes: DataFrame) -> DataFrame:
    merged = add_summaries(
        stored.select(*WINDOW_AVERAGE_SCHEMA), changes.select(*WINDOW_AVERAGE_SCHEMA)
    )
    return CONSUMPTION.with_folders(merged)


def load_day(store: SnapshotStore, messages: DataFrame, day: date) -> Snapshot:
    """Load the new messages for one ingestion date into all three zones in a single commit.

    Partial days are supported. No version is created if there are no new messages.
    """
    draft = store.draft()
    new_messages = _write_raw(draft, messages, day)
    if not new_messages.inputFiles():
        return store.snapshot(draft.version)
    mark_loaded(draft, new_messages)
    new_folder = draft.append(
        CURATED.table, CURATED.with_folders(valid_readings(new_messages))
    )
    averages = window_averages(store.read_folders(CURATED.table, [new_folder]))
    draft.upsert(CONSUMPTION.table, CONSUMPTION.with_folders(averages), _merge_averages)
    return draft.commit(day.isoformat())


def load_new_messages(store: SnapshotStore, messages: DataFrame) -> None:
    """Load all messages not yet in the store, committing one version per ingestion date."""
    for day in get_pending_days(store.snapshot(), messages):
        load_day(store, messages, day)


def _count_rows_by_version(
    store: SnapshotStore, snapshots: list[Snapshot], zone: Zone
) -> DataFrame:
    """Count a zone's rows per file and version, scanning folders shared between versions only once."""
    first_version, last_version = {}, {}
    for snapshot in snapshots:
        for folder in snapshot.folders(zone.table):
            first_version.setdefault(folder, snapshot.version)
            last_version[folder] = snapshot.version
    version_ranges = literal_table(
        store.spark,
        {"folder": "string", "first": "int", "last": "int"},
        [
            (folder, first_version[folder], last_version[folder])
            for folder in first_version
        ],
    )
    return (
        store.read_folders(
            zone.table, {folder.partition("/")[0] for folder in first_version}
        )
        .groupBy("_metadata.file_path")
        .agg(
            F.count("*").alias("rows"), F.sum(zone.readings_per_row()).alias("readings")
        )
        .join(version_ranges, folder_of_file(F.col("file_path")) == F.col("folder"))
        .withColumn("version", F.explode(F.sequence("first", "last")))
        .select("version", F.lit(zone.name).alias("zone"), "rows", "readings")
    )


def describe_versions(store: SnapshotStore) -> DataFrame:
    """Return each zone's row count at every version, computed from the data files."""
    snapshots = [
        store.snapshot(version) for version in range(store.latest_version() + 1)
    ]
    label = F.lit([snapshot.label for snapshot in snapshots])[F.col("version")]

    def sum_for_zone(column: str, zone: Zone) -> Column:
        return F.sum(F.when(F.col("zone") == zone.name, F.col(column)).otherwise(0))

    return (
        union_all(_count_rows_by_version(store, snapshots, zone) for zone in ZONES)
        .groupBy("version", label.cast("date").alias("through_day"))
        .agg(
            *(sum_for_zone("rows", zone).alias(f"{zone.name}_rows") for zone in ZONES),
            sum_for_zone("readings", CONSUMPTION).alias("averaged_readings"),
        )
    )


def atomic_zone_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic day by day, simulating a crash in the last load, and summarize each version."""
    store = SnapshotStore(spark, new_scratch_path(spark, "versioned-lake"))
    messages = read_messages(spark, data_dir)
    days = get_pending_days(store.snapshot(), messages)
    for day in days:
        if day == days[-1]:
            uncommitted_draft = store.draft()
            _write_raw(uncommitted_draft, messages, day)
        load_day(store, messages, day)
    return describe_versions(store)
