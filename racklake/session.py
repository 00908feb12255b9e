"""SparkSession configuration.

Results never depend on these settings: every job works in a caller-provided session, in any time zone.
"""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Lookup joins and zone writes rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has row-group statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # State for open sessions and sliding windows grows with the sensor fleet, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -Xms4g -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
_LINUX_JVM_OPTIONS = (
    "-XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
)

# Tuned for small data in local mode, where memory allocation and query planning dominate run time.
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        f"{_LOCAL_JVM_OPTIONS} {_LINUX_JVM_OPTIONS if sys.platform == 'linux' else ''}"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING}.state.HDFSBackedStateStoreProvider"
    ),
    # Without its native library, Hadoop spawns a process for every local file that it creates or
    # renames. These settings disable checksum files and use in-place renames.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "racklake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and the master set by spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def build_local_session(
    app_name: str, cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for running jobs on small datasets."""
    core_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        app_name, {**LOCAL_SETTINGS, **core_settings, **(settings or {})}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
