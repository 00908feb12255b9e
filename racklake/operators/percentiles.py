"""Exact percentiles for groups too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racklake.functions.clock import floor_div
from racklake.operators.joins import join_lookup


def percentile_from_histogram(
    column: str, running_count: Column, row_count: Column, percent: int
) -> Column:
    """Aggregate a cumulative histogram to the nearest-rank percentile given by ``percent``."""
    return F.min(F.when(running_count * 100 >= row_count * percent, F.col(column)))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    width: int,
) -> DataFrame:
    """Compute ``row_count`` and the named nearest-rank percentiles of an integer column per key.

    Values are bucketed into slices of ``width``. Per-slice counts identify the slices that contain
    a target rank, and only those are reduced to histograms and sorted. ``df`` is read twice.
    """
    sliced = df.select(*keys, column, floor_div(F.col(column), width).alias("slice"))
    key_window = Window.partitionBy(*keys)
    preceding_count = F.col("below")

    def contains_rank(percent: Column) -> Column:
        rank = F.greatest(floor_div(F.col("row_count") * percent + 99, 100), F.lit(1))
        return rank.between(preceding_count + 1, preceding_count + F.col("weight"))

    target_slices = (
        sliced.groupBy(*keys, "slice")
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "below", F.sum("weight").over(key_window.orderBy("slice")) - F.col("weight")
        )
        .withColumn("row_count", F.sum("weight").over(key_window))
        .filter(F.exists(F.lit(list(percentiles.values())), contains_rank))
        .drop("weight")
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(column)
    return (
        join_lookup(sliced, target_slices, [*keys, "slice"])
        .groupBy(*target_slices.columns, column)
        .agg(F.count("*").alias("weight"))
        .withColumn("so_far", preceding_count + F.sum("weight").over(slice_window))
        .groupBy(*keys, "row_count")
        .agg(
            *(
                percentile_from_histogram(
                    column, F.col("so_far"), F.col("row_count"), percent
                ).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
