"""Backfill the five-minute averages from stored readings, including late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from racklake.operators.windows import window_averages
from racklake.sources.snapshots import SnapshotStore
from racklake.sources.tables import read_history
from racklake.sources.workspace import new_scratch_path
from racklake.sources.zones import CONSUMPTION


def backfill_averages(readings: DataFrame, store: SnapshotStore) -> DataFrame:
    """Overwrite the averages in every (sensor type, month) partition covered by the readings.

    ``readings`` must contain whole months. The store is separate from the streaming zone, whose
    readers see only the stream's own output. Returns all averages in the store after the backfill.
    """
    draft = store.draft()
    draft.replace_partitions(
        CONSUMPTION.table, CONSUMPTION.with_folders(window_averages(readings))
    )
    return draft.commit("backfill", draft.version).read(CONSUMPTION.table)


def sensor_averages_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the five-minute averages for the full history."""
    store = SnapshotStore(spark, new_scratch_path(spark, "backfill"))
    return backfill_averages(read_history(spark, data_dir), store)
