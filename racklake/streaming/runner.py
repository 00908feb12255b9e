"""Utilities for configuring a streaming job's sinks and running them concurrently."""

import time
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from racklake.operators.task_sizes import bytes_per_task
from racklake.session import session_settings
from racklake.sources.files import join_path
from racklake.sources.snapshots import Draft, SnapshotStore
from racklake.sources.topics import open_retained_log
from racklake.sources.workspace import new_scratch_path

DEFAULT_TRIGGER = "20 seconds"
AVAILABLE_NOW = "available-now"
# A write task falls back to sorting its remaining rows only after this many output partitions.
OPEN_FILES_PER_TASK = 16

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class Sink:
    """A streaming query definition: checkpoint name, writer and per-query SQL settings.

    A query copies ``settings`` at startup. File scans and writes instead read the caller's session
    config in every batch, so ``file_settings`` stay applied to that session until the run ends.
    """

    name: str
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)
    file_settings: Mapping[str, str] = field(default_factory=dict)


# A job maps a message stream to sinks that write under a root directory.
Job = Callable[[DataFrame, str], list[Sink]]


def small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for a sink whose state does not grow with fleet size.

    With partial aggregation before the shuffle, a few partitions can keep up with many cores, and
    each extra partition would add a checkpoint file per batch.
    """
    num_partitions = min(max(spark.sparkContext.defaultParallelism // 4, 2), 32)
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def balanced_write_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for a stateless sink that rebalances its batches by output partition.

    A task may sort its rows, which takes about five times their shuffle size, so the advisory
    partition size is half of Spark's default unless the session sets it. Small output partitions
    are still written in parallel.
    """
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return {
        "spark.sql.adaptive.enabled": "true",
        advisory_size_key: spark.conf.get(advisory_size_key, "32m"),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }


def bounded_file_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return file settings that bound a write task's memory regardless of batch size.

    Rebalancing cannot split the rows that one scan task sends to one output partition, so input
    splits are kept small. A task with few output partitions uses concurrent writers and skips the
    sort, which also handles unsplittable input such as a large row group.
    """
    scan_bytes = min(bytes_per_task(spark), spark._jconf.filesMaxPartitionBytes())
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    return {
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
        max_writers_key: spark.conf.get(max_writers_key, str(OPEN_FILES_PER_TASK)),
    }


def folder_sink(
    name: str, df: DataFrame, root: str, settings: Mapping[str, str] | None = None
) -> Sink:
    """Build a sink that appends each row exactly once to the Parquet directory ``root/name``."""
    writer = df.writeStream.format("parquet").option("path", join_path(root, name))
    return Sink(name, writer, settings or {})


def store_sink(
    name: str, df: DataFrame, root: str, apply_batch: Callable[[Draft, DataFrame], None]
) -> Sink:
    """Build a sink that commits one version per batch to the store at ``root``, skipping replays."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Batch IDs are scoped to a checkpoint, which the query ID identifies.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store = SnapshotStore(spark, root)
        store.apply_once(
            lambda draft: apply_batch(draft, batch_df), f"{name} {query_id}", batch_id
        )

    return Sink(name, df.writeStream.foreachBatch(commit_batch))


def run_sinks(
    spark: SparkSession,
    sinks: Iterable[Sink],
    checkpoint_root: str,
    trigger: str = DEFAULT_TRIGGER,
    duration_seconds: float = 0,
) -> None:
    """Run sinks concurrently, each resuming from its own checkpoint.

    ``trigger`` is an interval, or ``AVAILABLE_NOW`` to process the backlog and stop. A duration of
    0 runs until stopped. The first failure is raised, and all sinks are always stopped on exit.
    """
    if duration_seconds < 0:
        raise ValueError("The duration must not be negative")
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    with ExitStack() as stack:
        queries = []
        for sink in sinks:
            checkpoint = join_path(checkpoint_root, sink.name)
            stack.enter_context(session_settings(spark, sink.file_settings))
            with session_settings(spark, sink.settings):
                query = sink.writer.trigger(**trigger_kwargs).start(
                    queryName=checkpoint, checkpointLocation=checkpoint
                )
            stack.callback(query.stop)
            queries.append(query)
        _monitor_queries(queries, duration_seconds or float("inf"))


def _monitor_queries(queries: list[StreamingQuery], duration_seconds: float) -> None:
    deadline = time.monotonic() + duration_seconds
    while queries and time.monotonic() < deadline:
        queries = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]
    for query in queries:
        if error := query.exception():
            raise error


def run_job(
    job: Job,
    messages: DataFrame,
    root: str,
    trigger: str = AVAILABLE_NOW,
    duration_seconds: float = 0,
) -> None:
    """Run a job, storing checkpoints alongside its output so that a rerun resumes from them."""
    checkpoint_root = join_path(root, "_checkpoints")
    run_sinks(
        messages.sparkSession,
        job(messages, root),
        checkpoint_root,
        trigger,
        duration_seconds,
    )


def run_on_retained_log(spark: SparkSession, data_dir: str, job: Job) -> str:
    """Stream the messages in ``data_dir`` through a job and return its new output directory."""
    root = new_scratch_path(spark, job.__name__)
    run_job(job, open_retained_log(data_dir).stream(spark), root)
    return root
