"""Incrementally maintain a table of daily statistics per series.

Rows store mergeable moments, so a late reading updates its day without rescanning the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.functions.stats import (
    anomaly_count,
    merge_moments,
    moments,
    sample_stddev,
)
from racklake.operators.curation import decode, flag_anomalies, is_valid
from racklake.plans.lake.increments import (
    get_pending_days,
    mark_loaded,
    get_unloaded_messages,
)
from racklake.schemas import POSITION_KEY, SERIES_KEY, reading_columns
from racklake.sources.snapshots import Draft, Snapshot, SnapshotStore, Table
from racklake.sources.tables import read_history, read_messages
from racklake.sources.workspace import new_scratch_path, written

DAILY_STATS = Table(
    "daily_stats",
    {
        **reading_columns(*SERIES_KEY),
        "day": "date",
        "moments": "struct<count:bigint,mean:double,squares:double,low:double,high:double>",
        "anomaly_count": "bigint",
    },
    ("day",),
)
_MERGE_KEY = [*SERIES_KEY, "day"]


def _merge_daily_stats(stored: DataFrame, changes: DataFrame) -> DataFrame:
    updates = changes.withColumnsRenamed(
        {"moments": "more", "anomaly_count": "more_anomalies"}
    )
    return stored.join(updates, _MERGE_KEY, "full").select(
        *_MERGE_KEY,
        merge_moments(F.col("moments"), F.col("more")).alias("moments"),
        (F.zeroifnull("anomaly_count") + F.zeroifnull("more_anomalies")).alias(
            "anomaly_count"
        ),
    )


def _upsert_daily_stats(draft: Draft, readings: DataFrame) -> None:
    changes = readings.groupBy(*SERIES_KEY, utc_date("event_time").alias("day")).agg(
        moments(F.col("value")).alias("moments"), anomaly_count()
    )
    draft.upsert(DAILY_STATS, changes, _merge_daily_stats)


def merge_increment(
    store: SnapshotStore, readings: DataFrame, batch_name: str
) -> Snapshot:
    """Merge a static batch of readings into the statistics by event date, once per ``batch_name``."""
    return store.apply_once(
        lambda draft: _upsert_daily_stats(draft, readings), batch_name
    )


def load_arrival_days(store: SnapshotStore, messages: DataFrame) -> None:
    """Merge the readings from all messages not yet loaded, one ingestion date at a time.

    A rerun resumes where the last run stopped, even mid-day, without double-counting messages.
    """
    reading = F.when(
        is_valid(), F.struct(*SERIES_KEY, "event_time", "value", "is_anomaly")
    )
    for day in get_pending_days(store.snapshot(), messages):
        draft = store.draft()
        decoded = flag_anomalies(decode(get_unloaded_messages(draft, messages, day)))
        increment = written(
            decoded.select(*POSITION_KEY, "ingestion_time", reading.alias("reading"))
        )
        _upsert_daily_stats(
            draft, increment.filter(F.col("reading").isNotNull()).select("reading.*")
        )
        mark_loaded(draft, increment)
        draft.commit("arrivals", draft.version)


def read_daily_stats(store: SnapshotStore) -> DataFrame:
    """Return the store's current statistics per series and day."""
    summary = F.col("moments")
    return store.read(DAILY_STATS).select(
        *_MERGE_KEY,
        summary["mean"].alias("mean_value"),
        summary["low"].alias("min_value"),
        summary["high"].alias("max_value"),
        summary["count"].alias("observation_count"),
        "anomaly_count",
        sample_stddev(summary).alias("stddev_value"),
    )


def daily_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from the history, update it incrementally from the topic, and return it."""
    store = SnapshotStore(spark, new_scratch_path(spark, "daily-stats"))
    merge_increment(store, read_history(spark, data_dir), "history")
    load_arrival_days(store, read_messages(spark, data_dir))
    return read_daily_stats(store)
