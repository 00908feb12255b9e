"""Scratch directories on the cluster's shared storage.

Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from racklake.session import session_settings
from racklake.sources.files import join_path

# Writing a table and reading it back truncates lineage, so its shuffle files can be removed without
# waiting for JVM garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="racklake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for results read more than once."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block, since micro-batches must not leave files behind.

    Lineage is preserved, so cached partitions can be recomputed after executor loss.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Fails if the path exists."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def written(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame on shared storage, giving the optimizer accurate size statistics."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))
