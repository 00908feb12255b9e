"""Retention policy: keep recent readings in full and roll up older ones into hourly summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, floor_timestamp, utc_date
from racklake.functions.stats import summary_aggregates
from racklake.operators.arrivals import lookback_start
from racklake.operators.windows import add_summaries
from racklake.schemas import SERIES_KEY, SUMMARY_SCHEMA, reading_columns
from racklake.sources.snapshots import Draft, Snapshot, SnapshotStore, Table
from racklake.sources.tables import TABLES, read_history
from racklake.sources.workspace import new_scratch_path

RETENTION_DAYS = 7

DETAIL = Table("detail", {**TABLES["curated_history"], "day": "date"}, ("day",))
HOURLY = Table(
    "hourly",
    {
        **reading_columns(*SERIES_KEY),
        "hour_start": "timestamp",
        **SUMMARY_SCHEMA,
        "day": "date",
    },
    ("day",),
)


def load_with_retention(
    store: SnapshotStore,
    readings: DataFrame,
    batch_name: str,
    retention_days: int = RETENTION_DAYS,
) -> Snapshot:
    """Load a batch of readings into the store and roll up expired rows into hourly summaries.

    Retention is measured from the latest arrival date. Summaries are upserted and detail rows are
    dropped in one atomic commit, so readers count each reading exactly once. The load is
    idempotent: a ``batch_name`` that was already applied is skipped.
    """

    def apply_batch(draft: Draft) -> None:
        existing = draft.read(DETAIL)
        incoming = readings.withColumn("day", utc_date("event_time")).select(
            *DETAIL.schema
        )
        cutoff = lookback_start(existing.unionByName(incoming), retention_days)
        expired = existing.filter(F.col("day") < utc_date(cutoff))
        summaries = (
            expired.unionByName(incoming.filter(F.col("event_time") < cutoff))
            .groupBy(
                *SERIES_KEY,
                floor_timestamp("event_time", HOUR_MS).alias("hour_start"),
                "day"
            )
            .agg(*summary_aggregates())
        )
        draft.upsert(HOURLY, summaries, add_summaries)
        draft.drop(DETAIL, DETAIL.partitions_of(expired))
        draft.append(DETAIL, incoming.filter(F.col("event_time") >= cutoff))

    return store.apply_once(apply_batch, batch_name)


def retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the last week of history in full and return hourly summaries of older readings."""
    store = SnapshotStore(spark, new_scratch_path(spark, "retention"))
    return (
        load_with_retention(store, read_history(spark, data_dir), "history")
        .read(HOURLY)
        .drop("day")
    )
