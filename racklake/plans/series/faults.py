"""Detect sensor faults that fixed thresholds miss: reporting gaps, stuck values and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, floor_div
from racklake.functions.stats import merge_moments, moments, sample_stddev
from racklake.operators.columns import evaluate_once
from racklake.operators.copies import first_arrivals
from racklake.operators.ordered import TIME_SLICE_MS
from racklake.operators.percentiles import percentile_from_histogram
from racklake.operators.runs import find_runs
from racklake.operators.task_sizes import task_count
from racklake.schemas import READING_KEY, SERIES_KEY
from racklake.sources.tables import read_history

GAP_MIN_MS = 5 * MINUTE_MS
GAP_FACTOR = 3
GAP_MIN_INTERVALS = 10

STUCK_MIN_READINGS = 5
STUCK_MIN_MS = 2 * HOUR_MS

BASELINE_MS = DAY_MS
BASELINE_MIN_READINGS = 12
OUTLIER_Z_THRESHOLD = 4.0


def _count_intervals(readings: DataFrame) -> DataFrame:
    """Count each series' reporting intervals by length (``gap_ms``); long ones retain ``end_ms``.

    The row count per series is bounded by its time range, not its reporting rate: short intervals
    are aggregated per time slice, and at most 288 long ones fit in a day. A slice's first and last
    readings also retain their timestamps, which are used to compute the intervals between slices.
    """
    event_ms = F.col("event_timestamp_ms")
    gap = F.col("gap_ms")
    end = F.col("end_ms")
    slice_window = Window.partitionBy("slice", *SERIES_KEY).orderBy(event_ms)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(end)
    # Set the partition count: the shuffled rows are so small that AQE would give one task
    # millions to sort.
    num_partitions = task_count(readings)
    return (
        readings.select(*READING_KEY)
        .distinct()
        .withColumn("slice", floor_div(event_ms, TIME_SLICE_MS))
        .repartition(num_partitions, "slice", *SERIES_KEY)
        .withColumns(
            {
                "gap_ms": event_ms - F.lag(event_ms).over(slice_window),
                "is_last": F.lead(event_ms).over(slice_window).isNull(),
            }
        )
        .withColumn(
            "end_ms",
            F.when(gap.isNull() | F.col("is_last") | (gap > GAP_MIN_MS), event_ms),
        )
        .groupBy("slice", *SERIES_KEY, "gap_ms", "end_ms")
        .count()
        .repartition(num_partitions, *SERIES_KEY)
        .withColumn("gap_ms", F.coalesce(gap, end - F.lag(end).over(series_window)))
        .filter(gap.isNotNull())
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return gaps longer than both five minutes and three times the series' median interval."""
    gap = F.col("gap_ms")
    gap_window = Window.partitionBy(*SERIES_KEY).orderBy(gap)
    series_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("count")
    median = percentile_from_histogram(
        "gap_ms", F.col("so_far"), F.col("intervals"), 50
    )
    return (
        _count_intervals(readings)
        .withColumns(
            {"so_far": count.over(gap_window), "intervals": count.over(series_window)}
        )
        .withColumn("usual_ms", median.over(series_window))
        .filter(F.col("intervals") >= GAP_MIN_INTERVALS)
        .filter((gap > GAP_MIN_MS) & (gap > F.col("usual_ms") * GAP_FACTOR))
        .select(
            *SERIES_KEY,
            (F.col("end_ms") - gap).alias("start_ms"),
            "end_ms",
            "gap_ms",
            "usual_ms",
        )
    )


def find_stuck_runs(readings: DataFrame) -> DataFrame:
    """Return runs of at least five equal values lasting two hours or more, ignoring duplicates."""
    is_stuck = (F.col("reading_count") >= STUCK_MIN_READINGS) & (
        F.col("end_ms") - F.col("start_ms") >= STUCK_MIN_MS
    )
    runs = find_runs(first_arrivals(readings, ["value"]), "value", keep=is_stuck)
    return runs.select(*SERIES_KEY, "start_ms", "end_ms", "value", "reading_count")


def with_trailing_moments(
    deduped: DataFrame, window_ms: int, width: int = TIME_SLICE_MS
) -> DataFrame:
    """Add ``baseline``: the moments of the series over the ``window_ms`` before each reading.

    Spark would recompute a sliding frame for every row, which is quadratic in the reporting rate.
    The window is instead split into a suffix of the oldest slice, some full slices, and a prefix of
    the current slice. Each reading gets a copy shifted forward by ``window_ms``, so both partial
    slices are running aggregates within one partition. The full slices are aggregated from the same
    shuffle. Moments are only merged, never subtracted, which avoids loss of precision.
    """
    slices_per_window, remainder = divmod(window_ms, width)
    if remainder or slices_per_window < 2:
        raise ValueError("The span must be two or more whole slices")
    event_ms = F.col("event_timestamp_ms")
    value = F.col("value")
    is_shifted = F.col("is_echo")

    effective_ms = F.when(is_shifted, event_ms + window_ms).otherwise(event_ms)
    # Columns derived from the timestamp are added after the shuffle. The rows are then so small
    # that AQE would give one task millions to sort, so set the partition count explicitly.
    shuffle_partitions = int(
        deduped.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(task_count(deduped), shuffle_partitions)
    exploded = (
        deduped.withColumn("is_echo", F.explode(F.lit([False, True])))
        .repartition(num_partitions, floor_div(effective_ms, width), *SERIES_KEY)
        .withColumns({"at": effective_ms, "slice": floor_div(effective_ms, width)})
    )

    lookback_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("slice")
        .rangeBetween(1 - slices_per_window, -1)
    )
    full_slices = (
        exploded.groupBy("slice", *SERIES_KEY)
        .agg(
            moments(F.when(~is_shifted, value)).alias("middle"),
            F.every(is_shifted).alias("is_empty"),
        )
        .filter(~F.col("is_empty"))
        .withColumn("middle", F.collect_list("middle").over(lookback_window))
        .withColumn("middle", _merge_all_moments(F.col("middle")))
    )

    slice_window = Window.partitionBy("slice", *SERIES_KEY)
    prefix_window = slice_window.orderBy(event_ms).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = slice_window.orderBy(F.desc("at"), F.desc("is_echo")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partials = (
        exploded.withColumn("oldest", moments(F.when(is_shifted, value), suffix_window))
        .filter(~is_shifted)
        .withColumn("newest", moments(value, prefix_window))
        .join(full_slices, ["slice", *SERIES_KEY], "left")
    )
    partials = evaluate_once(
        partials, "older", merge_moments(F.col("oldest"), F.col("middle"))
    )
    partials = evaluate_once(
        partials, "baseline", merge_moments(F.col("older"), F.col("newest"))
    )
    return partials.select(*deduped.columns, "baseline")


def _merge_all_moments(summaries: Column) -> Column:
    return F.aggregate(
        F.slice(summaries, 2, F.size(summaries)), F.get(summaries, 0), merge_moments
    )


def find_outliers(readings: DataFrame) -> DataFrame:
    """Return readings over four standard deviations from their series' trailing 24-hour mean."""
    baseline = F.col("baseline")
    z_score = F.try_divide(F.col("value") - baseline["mean"], sample_stddev(baseline))
    return (
        with_trailing_moments(first_arrivals(readings, ["value"]), BASELINE_MS)
        .filter(
            (baseline["count"] >= BASELINE_MIN_READINGS)
            & (F.abs(z_score) > OUTLIER_Z_THRESHOLD)
        )
        .select(
            *READING_KEY,
            "value",
            baseline["count"].alias("baseline_count"),
            baseline["mean"].alias("baseline_mean"),
            z_score.alias("z_score"),
        )
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outages in the history, relative to each series' median reporting interval."""
    return find_gaps(read_history(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in the history during which a sensor reported a constant value."""
    return find_stuck_runs(read_history(spark, data_dir))


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers in the history, relative to each series' rolling 24-hour baseline."""
    return find_outliers(read_history(spark, data_dir))
