"""Resample, smooth, forward-fill and align irregular time series.

Readings are deduplicated, keeping the first arrival.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, MINUTE_MS, epoch_ms_to_date, floor_div
from racklake.operators.copies import first_arrivals
from racklake.operators.ordered import TIME_SLICE_MS, explode_overlapping_slices
from racklake.schemas import READING_KEY, SERIES_KEY
from racklake.sources.tables import read_history

GRID_MS = 15 * MINUTE_MS
# Maximum age of a reading before it is considered stale.
MAX_STALENESS_MS = HOUR_MS
HALF_LIFE_MS = HOUR_MS

# 0.5 raised to this power underflows to exactly zero in double precision.
_HALF_LIVES_TO_ZERO = 1_075


def _slice_window() -> WindowSpec:
    return Window.partitionBy("slice", *SERIES_KEY).orderBy("event_timestamp_ms")


def resample(
    readings: DataFrame, grid_ms: int = GRID_MS, max_gap_ms: int = MAX_STALENESS_MS
) -> DataFrame:
    """Resample each series to a regular grid, linearly interpolating gaps up to ``max_gap_ms``."""
    event_ms = F.col("event_timestamp_ms")
    prev_ms = F.col("earlier_ms")
    start_ms = F.when(event_ms - prev_ms <= max_gap_ms, prev_ms).otherwise(event_ms - 1)
    first_step = floor_div(start_ms, grid_ms) + 1
    last_step = floor_div(event_ms, grid_ms)

    sample_ms = F.col("step") * grid_ms
    value = F.col("value")
    prev_value = F.col("earlier_value")
    interpolated = prev_value + (value - prev_value) * (sample_ms - prev_ms) / (
        event_ms - prev_ms
    )
    return (
        explode_overlapping_slices(first_arrivals(readings, ["value"]), max_gap_ms)
        .withColumns(
            {
                "earlier_ms": F.lag(event_ms).over(_slice_window()),
                "earlier_value": F.lag(value).over(_slice_window()),
            }
        )
        .filter(~F.col("is_repeat") & (first_step <= last_step))
        .withColumn("step", F.explode(F.sequence(first_step, last_step)))
        .select(
            *SERIES_KEY,
            F.timestamp_millis(sample_ms).alias("grid_time"),
            F.when(sample_ms == event_ms, value).otherwise(interpolated).alias("value"),
            (sample_ms != event_ms).alias("is_interpolated"),
        )
    )


def smooth(readings: DataFrame, half_life_ms: int = HALF_LIFE_MS) -> DataFrame:
    """Add each reading's exponentially smoothed ``level``, allowing for irregular intervals.

    The recurrence is linear, so it need not be evaluated sequentially. Each time slice is smoothed
    independently with a running sum, as if the series began there. The carry-over from preceding
    slices decays with the same half-life and is added afterwards as a correction.
    """
    slice_ms = min(TIME_SLICE_MS, 6 * half_life_ms)
    event_ms = F.col("event_timestamp_ms")
    value = F.col("value")

    def decay(elapsed_ms: Column) -> Column:
        return F.pow(0.5, elapsed_ms / half_life_ms)

    slice_start = F.col("slice") * slice_ms
    slice_window = _slice_window()
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The level lags the value by the sum of past changes, each decayed from its interval's start.
    delta = (F.lag(value).over(slice_window) - value) * decay(
        slice_start - F.lag(event_ms).over(slice_window)
    )
    local_sums = (
        first_arrivals(readings, ["value"])
        .withColumn("slice", floor_div(event_ms, slice_ms))
        .withColumn("step", F.zeroifnull(delta))
        .withColumn("trail", F.sum("step").over(running_window))
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("slice")
    lookback_window = series_window.rangeBetween(
        -_HALF_LIVES_TO_ZERO * half_life_ms // slice_ms - 1, -1
    )
    boundary_delta = (
        F.lag("last_value").over(series_window) - F.col("first_value")
    ) * decay(slice_start - F.lag("last_time").over(series_window))
    slice_delta = F.struct(
        slice_start.alias("at"), (F.col("opening") + F.col("inner")).alias("size")
    )
    carry_over = F.aggregate(
        F.collect_list(slice_delta).over(lookback_window),
        F.col("opening"),
        lambda acc, x: acc + x["size"] * decay(slice_start - x["at"]),
    )
    corrections = (
        local_sums.groupBy("slice", *SERIES_KEY)
        .agg(
            F.min_by(value, event_ms).alias("first_value"),
            F.max_by(value, event_ms).alias("last_value"),
            F.max(event_ms).alias("last_time"),
            F.sum("step").alias("inner"),
        )
        .withColumn("opening", F.zeroifnull(boundary_delta))
        .select("slice", *SERIES_KEY, carry_over.alias("inherited"))
    )
    level = value + (F.col("trail") + F.col("inherited")) * decay(
        event_ms - slice_start
    )
    corrected = local_sums.join(corrections, ["slice", *SERIES_KEY], "left")
    return corrected.select(*READING_KEY, "value", level.alias("level"))


def compute_daily_exposure(
    readings: DataFrame, max_fill_ms: int = MAX_STALENESS_MS
) -> DataFrame:
    """Return the observed time, anomalous time and time-weighted mean per series and UTC day.

    Each reading is forward-filled until the next one, for at most ``max_fill_ms``. Durations are
    clipped to time slice boundaries, and no slice crosses midnight.
    """
    event_ms = F.col("event_timestamp_ms")
    duration = F.col("held_ms")
    slice_start = F.col("slice") * TIME_SLICE_MS
    end = F.least(
        event_ms + max_fill_ms,
        F.lead(event_ms).over(_slice_window()),
        slice_start + TIME_SLICE_MS,
    )
    return (
        explode_overlapping_slices(
            first_arrivals(readings, ["value", "is_anomaly"]), max_fill_ms
        )
        .withColumn("held_ms", end - F.greatest(event_ms, slice_start))
        .filter(duration > 0)
        .groupBy(*SERIES_KEY, epoch_ms_to_date(slice_start).alias("day"))
        .agg(
            F.sum(duration).alias("covered_ms"),
            F.sum(F.when(F.col("is_anomaly"), duration).otherwise(0)).alias(
                "anomalous_ms"
            ),
            (F.sum(F.col("value") * duration) / F.sum(duration)).alias("weighted_mean"),
        )
    )


def align_sensors(
    readings: DataFrame,
    base_sensor: str = "temperature",
    other_sensors: Sequence[str] = ("humidity", "pressure"),
    max_age_ms: int = MAX_STALENESS_MS,
) -> DataFrame:
    """As-of join each ``base_sensor`` reading to its rack's latest ``other_sensors`` readings.

    Readings are partitioned by rack and time slice, then sorted together. Readings of the other
    sensors expire after ``max_age_ms`` and are replicated into later slices until then.
    """
    event_ms = F.col("event_timestamp_ms")
    sensor = F.col("sensor_type")
    is_base = sensor == base_sensor
    running_window = (
        Window.partitionBy("slice", "sensor_source")
        .orderBy(event_ms, is_base)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reading = F.struct(event_ms.alias("at"), "value")
    latest = {
        name: F.last(F.when(sensor == name, reading), True).over(running_window)
        for name in other_sensors
    }

    columns = []
    for name in other_sensors:
        age = event_ms - F.col(name)["at"]
        columns.append(F.when(age <= max_age_ms, F.col(name)["value"]).alias(name))
        columns.append(F.when(age <= max_age_ms, age).alias(f"{name}_age_ms"))
    deduped = first_arrivals(
        readings.filter(sensor.isin(base_sensor, *other_sensors)), ["value"]
    )
    return (
        explode_overlapping_slices(deduped, F.when(is_base, 0).otherwise(max_age_ms))
        .withColumns(latest)
        .filter(is_base)
        .select("sensor_source", event_ms, F.col("value").alias(base_sensor), *columns)
    )


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history to a 15-minute grid, interpolating short gaps but not outages."""
    return resample(read_history(spark, data_dir))


def smoothed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth the history with a half-life of one hour."""
    return smooth(read_history(spark, data_dir))


def anomaly_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' daily observed and anomalous time, independent of its reporting rate."""
    return compute_daily_exposure(read_history(spark, data_dir))


def aligned_climate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature reading with the humidity and pressure last measured at its rack."""
    return align_sensors(read_history(spark, data_dir))
