"""Window functions for groups too large for a single task.

``Window.partitionBy(key)`` sends all rows for a key to one task, and a single rack or topic
partition may hold a third of the data. These operators split each key's ordering range into
fixed-width slices and process them in parallel. Only a few rows per slice are then shuffled by key
to propagate results across slice boundaries. The results are identical to a regular window's.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, floor_div
from racklake.operators.joins import broadcast_if_small
from racklake.session import session_settings
from racklake.sources.workspace import materialize, written

# Slice widths for ordering by epoch milliseconds and by IDs or offsets. If the ordering values are
# unique within a key, the width is also the maximum number of rows per slice.
TIME_SLICE_MS = 6 * HOUR_MS
ID_SLICE = 1 << 14

# For rank limits up to this threshold, Spark applies the limit in each task before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

AggregateSpec = tuple[Callable[[Column], Column], Column]


def explode_overlapping_slices(
    readings: DataFrame, lookback_ms: Column | int, width: int = TIME_SLICE_MS
) -> DataFrame:
    """Add a time ``slice`` and replicate each reading into later slices within ``lookback_ms``.

    A window over one slice can then see all rows up to ``lookback_ms`` before that slice's own
    readings. ``is_repeat`` marks the replicated rows.
    """
    event_ms = F.col("event_timestamp_ms")
    first_slice = floor_div(event_ms, width)
    last_slice = floor_div(event_ms + lookback_ms, width)
    sliced = readings.withColumn(
        "slice", F.explode(F.sequence(first_slice, last_slice))
    )
    return sliced.withColumn("is_repeat", F.col("slice") != first_slice)


def filter_with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    keep: Column,
    columns: Sequence[str] = (),
    lag_names: Sequence[str] = ("previous",),
    width: int = TIME_SLICE_MS,
) -> DataFrame:
    """Add lag columns and filter by the ``keep`` predicate, which may reference them.

    ``lag_names`` names one new struct of ``order`` and ``columns`` per lag offset, starting at 1.
    ``order`` must be an integer column that is unique within a key. Only rows at slice boundaries
    are shuffled by key, to fill in the lag values for the first rows of each slice.
    """
    window = Window.partitionBy("_scope", *keys).orderBy(order)
    record = F.struct(order, *columns)
    lags = {
        name: F.lag(record, offset).over(window)
        for offset, name in enumerate(lag_names, start=1)
    }
    at_boundary = F.col(lag_names[-1]).isNull() | F.col("_is_tail")
    return (
        rows.withColumn("_scope", floor_div(F.col(order), width))
        .withColumns(
            {**lags, "_is_tail": F.lead(order, len(lag_names)).over(window).isNull()}
        )
        .filter(at_boundary | keep)
        .withColumn("_scope", F.when(~at_boundary, F.col("_scope")))
        .withColumns(
            {name: F.coalesce(name, lag_expr) for name, lag_expr in lags.items()}
        )
        .filter(keep)
        .drop("_scope", "_is_tail")
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    totals: Mapping[str, AggregateSpec],
    width: int,
    inclusive: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, sorted by the integer ``order``.

    ``totals`` maps each output column name to ``F.sum``, ``F.min`` or ``F.max`` and its input
    expression. If ``inclusive`` is set, the current row and its ties are included. An aggregate
    over an empty frame is null. ``rows`` is read twice.
    """
    agg_funcs = {name: func for name, (func, _) in totals.items()}
    sliced = rows.withColumns(
        {
            "_order": order,
            "_slice": floor_div(order, width),
            "_is_row": F.lit(True),
            **{name: value for name, (_, value) in totals.items()},
        }
    )

    def aggregate_over(window) -> dict[str, Column]:
        return {
            name: func(F.col(name)).over(window) for name, func in agg_funcs.items()
        }

    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Prepend a synthetic row to each slice that holds the aggregates of all preceding slices.
    prefix_totals = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(func(F.col(name)).alias(name) for name, func in agg_funcs.items()))
        .withColumns(
            {**aggregate_over(preceding_slices), "_order": F.col("_slice") * width - 1}
        )
    )
    preceding_rows = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_order")
        .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        sliced.unionByName(prefix_totals, allowMissingColumns=True)
        .withColumns(aggregate_over(preceding_rows))
        .filter("_is_row")
        .drop("_order", "_slice", "_is_row")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their row number in ``place``.

    Each task applies the limit before the shuffle.
    """
    if count < 1:
        raise ValueError(f"The number of rows must be positive, not {count}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("place", row_number).filter(F.col("place") <= count)
    if count <= int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        return top_rows
    with session_settings(rows.sparkSession, {_WINDOW_GROUP_LIMIT_CONF: str(count)}):
        return written(top_rows)


def with_rank(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add a zero-based ``rank`` within each key, for any distribution of ``order`` values.

    Rows are range-partitioned evenly, sorted and materialised. Each partition numbers its own rows,
    and the row counts per partition and key determine the rank offsets. Keys may be null.
    """
    partitioned = rows.repartitionByRange(*keys, order).sortWithinPartitions(
        *keys, order
    )
    partitioned = materialize(
        partitioned.withColumns(
            {
                "_range": F.struct(*keys, F.spark_partition_id().alias("_number")),
                "rank": F.monotonically_increasing_id(),
            }
        )
    )
    running_window = Window.partitionBy(
        *(F.col("_range")[key] for key in keys)
    ).orderBy("_range")
    first_rank = F.sum("rows").over(running_window) - F.col("rows")
    rank_offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.min("rank").alias("first_id"))
        .select("_range", (first_rank - F.col("first_id")).alias("_shift"))
    )
    joined = partitioned.join(broadcast_if_small(rank_offsets), "_range")
    return joined.select(*rows.columns, (F.col("rank") + F.col("_shift")).alias("rank"))
