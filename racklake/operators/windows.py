"""Averages over fixed event-time windows, for batches and watermarked streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racklake.functions.clock import (
    DAY_MS,
    MIN_EPOCH_MS,
    MINUTE_MS,
    add_millis,
    floor_timestamp,
)
from racklake.functions.stats import merge_summaries, summary_aggregates
from racklake.schemas import SUMMARY_SCHEMA

WINDOW_MS = 5 * MINUTE_MS
WATERMARK_DELAY_MS = 2 * MINUTE_MS

# Spark initialises watermarks to 1970, so it drops older readings as late even in the first batch.
# Streams therefore shift event time forward by an offset that moves year 1 past 1970.
STREAM_CLOCK_LEAD_MS = DAY_MS - MIN_EPOCH_MS


def window_end(window_ms: int = WINDOW_MS) -> Column:
    """Return the end of the epoch-aligned window that contains a reading."""
    return add_millis(floor_timestamp("event_time", window_ms), window_ms)


def window_averages(readings: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Compute batch statistics per sensor type and window, including incomplete windows."""
    return readings.groupBy(
        "sensor_type",
        floor_timestamp("event_time", window_ms).alias("window_start"),
        window_end(window_ms).alias("window_end"),
    ).agg(*summary_aggregates())


def add_summaries(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge two summary tables, grouping by all columns that are not statistics."""
    keys = [name for name in stored.columns if name not in SUMMARY_SCHEMA]
    return stored.unionByName(changes).groupBy(*keys).agg(*merge_summaries())


def with_watermark(
    readings: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Add and watermark ``stream_time``, the event time shifted by ``STREAM_CLOCK_LEAD_MS``."""
    shifted = readings.withColumn(
        "stream_time", add_millis("event_time", STREAM_CLOCK_LEAD_MS)
    )
    return shifted.withWatermark("stream_time", f"{delay_ms} milliseconds")


def closed_windows(
    readings: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    window_ms: int = WINDOW_MS,
    slide_ms: int | None = None,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Aggregate a stream by key and epoch-aligned window, emitted once the watermark closes it."""
    slide_ms = slide_ms or window_ms
    window_duration, slide_duration, start_offset = (
        f"{millis} milliseconds"
        for millis in (window_ms, slide_ms, STREAM_CLOCK_LEAD_MS % slide_ms)
    )
    grouped = (
        with_watermark(readings, delay_ms)
        .groupBy(
            *keys,
            F.window("stream_time", window_duration, slide_duration, start_offset),
        )
        .agg(*aggregates)
    )
    return grouped.select(
        *keys,
        add_millis("window.start", -STREAM_CLOCK_LEAD_MS).alias("window_start"),
        add_millis("window.end", -STREAM_CLOCK_LEAD_MS).alias("window_end"),
        *grouped.columns[len(keys) + 1 :],
    )


def closed_window_averages(readings: DataFrame) -> DataFrame:
    """Compute streaming statistics per sensor type for each closed five-minute window."""
    return closed_windows(readings, ["sensor_type"], summary_aggregates())
