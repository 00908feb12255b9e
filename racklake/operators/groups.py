"""Run iterative per-group computations in a single task when the group is small enough."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racklake.schemas import Schema, arrow_schema, to_ddl
from racklake.sources.workspace import materialize, written

MAX_ROWS_PER_TASK = 1_000_000

# One group's rows in columnar form, mapping each column name to an array.
Group = Mapping[str, np.ndarray]


def split_by_size(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups (``None`` if absent).

    Iterating over a small group is cheap within a task, but costs a shuffle per iteration in Spark.
    Callers process small groups in one pass and use distributed iteration only for large ones.
    """
    df = materialize(df)
    oversized_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).drop("count")
    )
    if oversized_keys.isEmpty():
        return df, None
    oversized_keys = written(oversized_keys)
    small_df, large_df = (
        df.join(oversized_keys, list(keys), how) for how in ("anti", "semi")
    )
    return small_df, materialize(large_df)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Group], Iterable[tuple]],
    result_schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each group of bounded size and prepend the group keys to its results."""
    schema = {**dict(df.select(*keys).dtypes), **result_schema}
    pa_schema = arrow_schema(schema)
    input_columns = [name for name in df.columns if name not in keys]

    def process_group(key, group):
        key_values = [value.as_py() for value in key]
        result_rows = func({name: group[name].to_numpy() for name in input_columns})
        records = [dict(zip(schema, (*key_values, *row))) for row in result_rows]
        return pa.Table.from_pylist(records, pa_schema)

    # AQE would coalesce partitions by byte size, but the cost here scales with the group count.
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, to_ddl(schema))
    )
