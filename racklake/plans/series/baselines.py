"""Baseline mean and standard deviation per series, computed by iterative sigma clipping."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.operators.groups import (
    MAX_ROWS_PER_TASK,
    Group,
    apply_per_group,
    split_by_size,
)
from racklake.schemas import SERIES_KEY
from racklake.sources.tables import read_history
from racklake.sources.workspace import written

CLIP_DEVIATIONS = 3.0
MAX_PASSES = 10

_BASELINE_SCHEMA = {
    "kept_count": "bigint",
    "discarded_count": "bigint",
    "rounds": "int",
    "baseline_mean": "double",
    "baseline_stddev": "double",
}


def clip_outliers(
    readings: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute each series' baseline with up to ten passes of three-sigma clipping.

    The readings are scanned once to build a histogram of values. A series whose histogram fits in
    one task is clipped in memory; larger series are clipped together with one aggregation per pass.
    """
    histogram = readings.groupBy(*SERIES_KEY, "value").agg(F.count("*").alias("weight"))
    small_df, large_df = split_by_size(histogram, SERIES_KEY, max_rows_per_task)
    baselines = apply_per_group(small_df, SERIES_KEY, _clip_in_task, _BASELINE_SCHEMA)
    return (
        baselines
        if large_df is None
        else baselines.unionByName(_clip_distributed(large_df))
    )


def _clip_in_task(histogram: Group) -> list[tuple]:
    values = histogram["value"]
    weights = histogram["weight"]
    total_count = weights.sum()
    for passes in range(MAX_PASSES + 1):
        kept_count = weights.sum()
        if len(values) == 1:
            mean = values[0]
            stddev = 0.0 if kept_count > 1 else None
            break
        mean = values @ weights / kept_count
        stddev = np.sqrt((values - mean) ** 2 @ weights / (kept_count - 1))
        is_inlier = np.abs(values - mean) <= CLIP_DEVIATIONS * stddev
        if is_inlier.all():
            break
        values = values[is_inlier]
        weights = weights[is_inlier]
    return [(kept_count, total_count - kept_count, passes, mean, stddev)]


def _clip_distributed(histogram: DataFrame) -> DataFrame:
    """Run sigma clipping with one distributed aggregation per pass.

    Inliers always form a contiguous range, so the only state carried between passes is each
    series' bounds and summary statistics.
    """
    value = F.col("value")
    weight = F.col("weight")
    kept_count = F.sum("weight")
    state = histogram.groupBy(*SERIES_KEY).agg(
        kept_count.alias("total"),
        kept_count.alias("kept_count"),
        F.lit(0).alias("rounds"),
        (F.sum(value * weight) / kept_count).alias("baseline_mean"),
        F.lit(float("inf")).alias("baseline_stddev"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    # Centre on the previous mean to avoid catastrophic cancellation when the variance is small.
    deviation = value - F.col("baseline_mean")
    mean_shift = F.sum(deviation * weight) / kept_count
    sum_squares = F.greatest(
        F.sum(deviation * deviation * weight) - mean_shift * mean_shift * kept_count,
        F.lit(0.0),
    )
    sum_squares = F.when(F.min(value) < F.max(value), sum_squares).otherwise(0.0)
    is_constant = F.col("low") == F.col("high")
    threshold = F.col("baseline_stddev") * CLIP_DEVIATIONS
    max_deviation = F.greatest(
        *(F.abs(F.col(bound) - F.col("baseline_mean")) for bound in ("low", "high"))
    )

    state = written(state)
    for _ in range(MAX_PASSES + 1):
        state = written(
            histogram.join(state, SERIES_KEY)
            .filter(value.between(F.col("low"), F.col("high")))
            .filter(is_constant | (F.abs(deviation) <= threshold))
            .groupBy(*SERIES_KEY, "total")
            .agg(
                kept_count.alias("kept_count"),
                (
                    F.max("rounds") + (kept_count < F.max("kept_count")).cast("int")
                ).alias("rounds"),
                (F.max("baseline_mean") + mean_shift).alias("baseline_mean"),
                F.sqrt(F.try_divide(sum_squares, kept_count - 1)).alias(
                    "baseline_stddev"
                ),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        if state.filter(~is_constant & (max_deviation > threshold)).isEmpty():
            break
    discarded_count = F.col("total") - F.col("kept_count")
    return state.withColumn("discarded_count", discarded_count).select(
        *SERIES_KEY, *_BASELINE_SCHEMA
    )


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each series in the history, excluding outliers."""
    return clip_outliers(read_history(spark, data_dir))
