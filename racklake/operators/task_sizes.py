"""Scale parallelism with input size to keep the amount of data per task bounded.

Spark splits scans and coalesces shuffle partitions by compressed size. Readings are 10-20x larger
in a sort or hash table, so the default settings assign millions of them to each task.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from racklake.session import session_settings

# Session config key for the target on-disk input size per task. The default is about half a
# million readings.
TASK_INPUT_BYTES_CONF = "spark.racklake.taskInputBytes"
TASK_INPUT_BYTES = 8 << 20


def bytes_per_task(spark: SparkSession) -> int:
    """Return the session's target on-disk input size per task, in bytes."""
    return int(spark.conf.get(TASK_INPUT_BYTES_CONF, str(TASK_INPUT_BYTES)))


def _input_bytes(df: DataFrame) -> int:
    """Sum the input file sizes. Other sources are skipped, as the planner only estimates them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        node.relation() for node in sources if node.nodeName() == "LogicalRelation"
    )
    files = (
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return sum(rel.sizeInBytes() for rel in files)


def task_count(df: DataFrame) -> int:
    """Return the number of tasks needed for the input files of ``df``, at least one per core."""
    spark = df.sparkSession
    target_bytes = bytes_per_task(spark)
    return max(
        math.ceil(_input_bytes(df) / target_bytes),
        spark.sparkContext.defaultParallelism,
    )


def scoped_parallelism(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which jobs scan and shuffle with at least ``task_count`` partitions.

    AQE still coalesces shuffle partitions up to its advisory partition size.
    """
    spark, num_tasks = df.sparkSession, task_count(df)
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return session_settings(spark, settings)
