"""Remove duplicate readings caused by gateway retries and replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.functions.stats import anomaly_count
from racklake.operators.columns import union_all
from racklake.operators.copies import first_arrivals
from racklake.operators.curation import valid_readings
from racklake.operators.task_sizes import scoped_parallelism
from racklake.schemas import POSITION_KEY, READING_KEY
from racklake.sources.snapshots import Snapshot, SnapshotStore, Table
from racklake.sources.tables import TABLES, read_history, read_messages
from racklake.sources.workspace import new_scratch_path, write_table

UNIQUE_READINGS = Table(
    "readings", {**TABLES["curated_history"], "day": "date"}, ("sensor_type", "day")
)


def deduplicate_with_counts(readings: DataFrame) -> DataFrame:
    """Return each reading's first arrival, with its occurrence count and a value-conflict flag."""
    agg_exprs = [
        F.count("*").alias("copy_count"),
        (F.min("value") != F.max("value")).alias("has_conflict"),
    ]
    return first_arrivals(
        readings, ["value", "is_anomaly", *POSITION_KEY, "ingestion_time"], agg_exprs
    )


def first_copies(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the first arrival of each with the history table's columns."""
    non_key_columns = [
        name for name in TABLES["curated_history"] if name not in READING_KEY
    ]
    return first_arrivals(readings, non_key_columns)


def merge_readings(store: SnapshotStore, readings: DataFrame) -> Snapshot:
    """Insert the first arrival of each reading not yet in the store, and commit a new version.

    The merge is insert-only and idempotent. All duplicates of a reading share a partition, so only
    the partitions of the incoming rows are read. Existing keys are first semi-joined to the incoming
    rows, which avoids shuffling the existing rows when the batch is small.
    """
    draft = store.draft()
    incoming = first_copies(readings).withColumn("day", utc_date("event_time"))
    with (
        scoped_parallelism(readings),
        draft.read_touched(UNIQUE_READINGS, incoming) as (existing, incoming),
    ):
        matched_keys = existing.select(*READING_KEY).join(incoming, READING_KEY, "semi")
        draft.append(UNIQUE_READINGS, incoming.join(matched_keys, READING_KEY, "anti"))
    return draft.commit("merge", draft.version)


def _union_versions(before: Snapshot, after: Snapshot) -> DataFrame:
    """Union two snapshots with ``in_before`` and ``in_after`` flags, reading each folder only once.

    A folder appears only in the earlier snapshot if the store has since compacted its small files.
    """
    folders_before, folders_after = (
        set(snapshot.folders(UNIQUE_READINGS)) for snapshot in (before, after)
    )

    def read_with_flags(
        folders: set[str], in_before: bool, in_after: bool
    ) -> DataFrame:
        store = after.store if in_after else before.store
        df = store.read_folders(UNIQUE_READINGS, sorted(folders))
        return df.withColumns(
            {"in_before": F.lit(in_before), "in_after": F.lit(in_after)}
        )

    return union_all(
        [
            read_with_flags(
                folders_before & folders_after, in_before=True, in_after=True
            ),
            read_with_flags(
                folders_before - folders_after, in_before=True, in_after=False
            ),
            read_with_flags(
                folders_after - folders_before, in_before=False, in_after=True
            ),
        ]
    )


def describe_merge(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return inserted row counts and post-merge statistics per sensor type and day.

    Rows with a null day always count as inserted.
    """
    rows_before = F.count_if(F.col("in_before") & F.col("day").isNotNull())
    rows_after = F.count_if("in_after")
    post_merge_columns = {
        name: F.when(F.col("in_after"), F.col(name)) for name in ("value", "is_anomaly")
    }
    return (
        _union_versions(before, after)
        .withColumns(post_merge_columns)
        .groupBy(*UNIQUE_READINGS.partition_by)
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("inserted_count"),
            rows_after.alias("rows_after"),
            F.avg("value").alias("mean_value"),
            anomaly_count(),
        )
        .filter(F.col("rows_after") > 0)
    )


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated history to a new table and return it."""
    history = read_history(spark, data_dir)
    with scoped_parallelism(history):
        return write_table(
            deduplicate_with_counts(history), new_scratch_path(spark, "deduplicated")
        )


def merge_messages_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, merge the topic's readings into it, and return daily merge statistics."""
    store = SnapshotStore(spark, new_scratch_path(spark, "history"))
    before = merge_readings(store, read_history(spark, data_dir))
    after = merge_readings(store, valid_readings(read_messages(spark, data_dir)))
    return describe_merge(before, after)
