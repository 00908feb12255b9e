"""Compact the small files of a curated zone into fewer, larger files."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.functions.stats import anomaly_count
from racklake.operators.columns import union_all
from racklake.operators.joins import join_lookup
from racklake.operators.task_sizes import scoped_parallelism
from racklake.schemas import POSITION_KEY
from racklake.session import session_settings
from racklake.sources.files import Storage, join_path
from racklake.sources.tables import read_history
from racklake.sources.workspace import new_scratch_path, written
from racklake.sources.zones import CURATED, Zone

TARGET_FILE_BYTES = 128 << 20
ROWS_PER_LOAD_TASK = 2_000_000

_PARTITION_COLUMNS = [CURATED.key, *CURATED.calendar]
# With this setting, a task sorts by partition columns only once it sees a second output partition.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class CompactionError(RuntimeError):
    """The row counts of the compacted output do not match the source."""


def _with_salt(stored: DataFrame) -> DataFrame:
    """Add a salt hashed from file path and row index: stable on retry, uniform even for duplicates."""
    return stored.withColumn(
        "lot", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def _task_id_from_salt() -> Column:
    """Map a row's salt to a task ID in its group's range, ``[tasks_so_far - tasks, tasks_so_far)``."""
    return (F.col("tasks_so_far") - 1 - F.pmod("lot", "tasks")).cast("int")


def _partition_file_stats(scans: Sequence[DataFrame]) -> DataFrame:
    file_columns = ["_metadata.file_name", "_metadata.file_size"]
    file_stats = union_all(
        scan.groupBy(*_PARTITION_COLUMNS, *file_columns).count() for scan in scans
    )
    return written(
        file_stats.groupBy(*_PARTITION_COLUMNS).agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def compact(
    spark: SparkSession,
    lake_root: str,
    new_lake_root: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy a lake's curated zone to a new lake in files of about the target size.

    The source is not modified. The copy keeps all columns, including those added by schema evolution,
    and moves to its final path once every partition's row count is verified. Returns file counts per
    partition. The copy cannot be a streaming sink; for an active lake, use ``compact_live_zone``.
    """
    if CURATED.exists(spark, new_lake_root):
        raise FileExistsError(f"{CURATED.path(new_lake_root)} exists already")
    zone = CURATED.as_stored(spark, lake_root)
    scans = zone.scans(spark, lake_root)
    target_path = zone.path(new_lake_root)
    return _rewrite_and_verify(
        zone, scans, new_lake_root, target_path, target_file_bytes
    )


def compact_live_zone(
    spark: SparkSession, lake_root: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame | None:
    """Compact the files added since the last compaction while the stream keeps writing.

    The output is a new generation of the zone, which readers use instead of the original files.
    The newest committed files are deferred to the next run, as an in-flight batch may have files with
    the same modification time. Returns file counts per partition, or None if nothing was compacted.
    """
    zone = CURATED.as_stored(spark, lake_root)
    if not zone.belongs_to_stream(spark, lake_root):
        raise ValueError(
            f"No stream writes {zone.path(lake_root)}; compact it into a new lake"
        )
    live_scan = zone.scans(spark, lake_root)[-1]
    mtime = F.unix_millis("_metadata.file_modification_time")
    min_mtime, max_mtime = (
        live_scan.select(mtime.alias("at")).agg(F.min("at"), F.max("at")).first()
    )
    if min_mtime == max_mtime:
        return None
    eligible = live_scan.filter(mtime < max_mtime)
    target_path = zone.generation_path(lake_root, max_mtime)
    return _rewrite_and_verify(
        zone, [eligible], lake_root, target_path, target_file_bytes
    )


def _rewrite_and_verify(
    zone: Zone,
    scans: Sequence[DataFrame],
    lake_root: str,
    target_path: str,
    target_file_bytes: int,
) -> DataFrame:
    """Write compacted files to a staging directory, verify their row counts and publish them.

    Uses one task per output file, so no task reads much more than ``target_file_bytes``.
    """
    spark = scans[0].sparkSession
    stats_before = _partition_file_stats(scans)
    target_file_count = F.least(F.ceil(F.col("bytes") / target_file_bytes), "files")
    task_counts = stats_before.select(
        *_PARTITION_COLUMNS, target_file_count.alias("tasks")
    )
    num_tasks = task_counts.agg(F.sum("tasks")).first()[0] or 1
    # The global window is cheap: there is only one row per table partition.
    task_counts = task_counts.withColumn(
        "tasks_so_far", F.sum("tasks").over(Window.orderBy(*_PARTITION_COLUMNS))
    )

    staging_root = join_path(lake_root, f"_compacting-{uuid4().hex}")
    salted = union_all(map(_with_salt, scans))
    repartitioned = (
        join_lookup(salted, task_counts, _PARTITION_COLUMNS)
        .repartitionById(num_tasks, _task_id_from_salt())
        .select(*zone.schema)
    )
    with session_settings(spark, _UNSORTED_WRITE_SETTINGS):
        zone.write_as_partitioned(repartitioned, staging_root)

    stats_after = _partition_file_stats(zone.scans(spark, staging_root))
    comparison = stats_before.alias("old").join(
        stats_after.alias("new"), _PARTITION_COLUMNS, "full"
    )
    if mismatch := comparison.filter(
        ~F.col("old.rows").eqNullSafe(F.col("new.rows"))
    ).first():
        raise CompactionError(
            f"Row counts differ in the copy at {staging_root}: {mismatch}"
        )
    Storage(spark, lake_root).publish(zone.path(staging_root), target_path)
    return comparison.select(
        *_PARTITION_COLUMNS,
        F.col("old.files").alias("files_before"),
        F.col("new.files").alias("files_after"),
    )


def load_by_arrival_day(readings: DataFrame, lake_root: str) -> None:
    """Write readings to a curated zone so that each file holds a single ingestion date.

    This reproduces the file layout of daily loads. Each date gets its own tasks, in proportion to
    its row count.
    """
    ingestion_date = utc_date("ingestion_time").alias("arrived")
    task_counts = written(
        readings.groupBy(ingestion_date)
        .agg(F.ceil(F.count("*") / ROWS_PER_LOAD_TASK).alias("tasks"))
        .withColumn("tasks_so_far", F.sum("tasks").over(Window.orderBy("arrived")))
    )
    repartitioned = (
        _with_salt(readings)
        .select("*", ingestion_date)
        # Small enough to broadcast: one row per calendar day.
        .join(F.broadcast(task_counts), "arrived")
        .repartitionById(
            task_counts.agg(F.sum("tasks")).first()[0] or 1, _task_id_from_salt()
        )
        .select(*readings.columns)
    )
    CURATED.write_as_partitioned(repartitioned, lake_root)


def compact_curated_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history by ingestion date, compact the zone, and summarize each resulting partition."""
    lake_root = new_scratch_path(spark, "lake")
    compacted_root = new_scratch_path(spark, "compacted-lake")
    load_by_arrival_day(read_history(spark, data_dir), lake_root)
    file_counts = compact(spark, lake_root, compacted_root)
    readings = CURATED.read(spark, compacted_root)
    partition_stats = readings.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*POSITION_KEY).alias("position_count"),
        anomaly_count(),
        F.avg("value").alias("mean_value"),
    )
    with scoped_parallelism(readings):
        return written(partition_stats).join(file_counts, _PARTITION_COLUMNS)
