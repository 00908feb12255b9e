"""Detect drift and change points in each series' daily means."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import DAY_MS, add_millis
from racklake.operators.arrivals import lookback_start
from racklake.operators.groups import Group, apply_per_group
from racklake.operators.means import daily_means
from racklake.schemas import SERIES_KEY
from racklake.sources.tables import read_history
from racklake.sources.zones import filter_measured_since

TREND_DAYS = 30
TREND_MIN_DAYS = 3

STEP_MIN_DAYS = 2
STEP_MIN_SIZE = 1.0
STEP_MAX_COST_SHARE = 0.7


def fit_drift_trends(readings: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Fit a least-squares line to each series' daily means, up to the latest ingestion date."""
    start = lookback_start(readings, days - 1)
    end = add_millis(start, days * DAY_MS)
    recent = filter_measured_since(readings, start).filter(F.col("event_time") < end)
    day_number = F.unix_date("day")
    slope = F.regr_slope("mean", day_number)
    return (
        daily_means(recent)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            slope.alias("slope_per_day"),
            (F.avg("mean") + slope * (F.max(day_number) - F.avg(day_number))).alias(
                "fitted_last"
            ),
        )
        .filter(F.col("day_count") >= TREND_MIN_DAYS)
    )


def _segment_series(series: Group) -> Iterator[tuple]:
    """Run binary segmentation, yielding the first day after each split and both segment means."""
    sort_idx = series["day"].argsort()
    days = series["day"][sort_idx]
    means = series["mean"][sort_idx]
    segments = [(0, len(means))]
    while segments:
        start, end = segments.pop()
        left_sizes = np.arange(STEP_MIN_DAYS, end - start - STEP_MIN_DAYS + 1)
        if not left_sizes.size:
            continue
        centred = means[start:end] - means[start:end].mean()
        left_sums = centred.cumsum()[left_sizes - 1]
        gains = left_sums**2 * (1 / left_sizes + 1 / (end - start - left_sizes))
        split = start + left_sizes[gains.argmax()]
        cost = centred @ centred
        mean_before = means[start:split].mean()
        mean_after = means[split:end].mean()
        has_sufficient_gain = cost - gains.max() < STEP_MAX_COST_SHARE * cost
        if has_sufficient_gain and abs(mean_after - mean_before) > STEP_MIN_SIZE:
            yield days[split].item(), mean_before, mean_after
            segments += [(start, split), (split, end)]


def find_change_points(readings: DataFrame) -> DataFrame:
    """Return the days of persistent level shifts per series. A task holds one mean per day."""
    output_schema = {
        "change_day": "date",
        "mean_before": "double",
        "mean_after": "double",
    }
    return apply_per_group(
        daily_means(readings), SERIES_KEY, _segment_series, output_schema
    )


def source_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' trend over the last 30 days of history, to detect sensor drift."""
    return fit_drift_trends(read_history(spark, data_dir))


def level_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persistent level shifts in the history, such as after a sensor replacement."""
    return find_change_points(read_history(spark, data_dir))
