"""Measure late-arriving data and its impact on the watermarked averages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    add_millis,
)
from racklake.functions.stats import percent
from racklake.operators.copies import deduplicate_by_position
from racklake.operators.curation import is_future_dated, valid_readings
from racklake.operators.joins import join_lookup
from racklake.operators.ordered import TIME_SLICE_MS, with_running
from racklake.operators.percentiles import exact_percentiles
from racklake.operators.windows import WATERMARK_DELAY_MS, window_end
from racklake.schemas import POSITION_KEY, READING_KEY, SERIES_KEY
from racklake.sources.tables import read_history, read_messages
from racklake.sources.workspace import materialize, written

BATCH_MS = 20 * SECOND_MS
WATERMARK_DELAY_MINUTES = (0, 2, 5, 15, 60, 360)
DELAY_PERCENTILES = {
    "min_delay_ms": 0,
    "median_delay_ms": 50,
    "p95_delay_ms": 95,
    "max_delay_ms": 100,
}


def _batch_id() -> Column:
    return floor_div(F.unix_millis("ingestion_time"), BATCH_MS).alias("batch")


def _with_prior_max_event_time(df: DataFrame) -> DataFrame:
    """Add the maximum ``event_time`` of all prior batches, used to derive the watermark."""
    aggregates = {"newest_before": (F.max, F.col("event_time"))}
    return with_running(df, [], F.col("batch"), aggregates, width=HOUR_MS // BATCH_MS)


def find_late_readings(
    readings: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return readings whose window the watermark had closed when their 20-second batch ran."""
    columns = [*POSITION_KEY, *SERIES_KEY, "event_time"]
    batched = materialize(readings.select(*columns, _batch_id()))
    batch_max_times = batched.groupBy("batch").agg(
        F.max("event_time").alias("event_time")
    )
    watermarks = _with_prior_max_event_time(batch_max_times).select(
        "batch", add_millis("newest_before", -delay_ms).alias("watermark")
    )
    return (
        join_lookup(batched, watermarks, ["batch"])
        .select(*columns, window_end().alias("window_end"), "watermark")
        .filter(F.col("window_end") <= F.col("watermark"))
    )


def sweep_watermark_delays(
    readings: DataFrame, minutes: Sequence[int] = WATERMARK_DELAY_MINUTES
) -> DataFrame:
    """Count the readings that would be dropped as late, per sensor type and watermark delay.

    Future-dated readings are excluded because they would advance the watermark and make all
    subsequent readings late.
    """
    filtered = readings.filter(~is_future_dated())
    window_counts = materialize(
        deduplicate_by_position(filtered, "sensor_type", "event_time", "ingestion_time")
        .groupBy(_batch_id(), "sensor_type", window_end().alias("window_end"))
        .agg(F.count("*").alias("readings"), F.max("event_time").alias("event_time"))
    )
    watermark = add_millis(
        "newest_before", -F.col("allowance_minutes").cast("bigint") * MINUTE_MS
    )
    late_count = F.sum(
        F.when(F.col("window_end") <= watermark, F.col("readings")).otherwise(0)
    )
    return (
        _with_prior_max_event_time(window_counts)
        .withColumn("allowance_minutes", F.explode(F.lit(list(minutes))))
        .groupBy("sensor_type", "allowance_minutes")
        .agg(
            F.sum("readings").alias("reading_count"),
            late_count.alias("late_count"),
            percent(late_count, F.sum("readings")).alias("late_percent"),
        )
    )


def _count_out_of_order_by_source(readings: DataFrame) -> DataFrame:
    """Count records per source that were ingested after a newer reading in the same series."""
    with_min_ingestion_time = with_running(
        readings,
        keys=SERIES_KEY,
        order=-F.col("event_timestamp_ms"),
        totals={"overtaken_at": (F.min, F.col("ingestion_time"))},
        width=TIME_SLICE_MS,
    )
    out_of_order = with_min_ingestion_time.filter(
        F.col("overtaken_at") < F.col("ingestion_time")
    )
    return out_of_order.groupBy("sensor_source").agg(
        F.count("*").alias("out_of_order_count")
    )


def compute_delay_profile(readings: DataFrame) -> DataFrame:
    """Compute exact ingestion delay percentiles and the out-of-order count for each source."""
    deduped = written(
        deduplicate_by_position(readings, *READING_KEY, "ingestion_time").drop(
            *POSITION_KEY
        )
    )
    delays = deduped.withColumn(
        "delay", F.unix_millis("ingestion_time") - F.col("event_timestamp_ms")
    )
    return (
        exact_percentiles(
            delays, ["sensor_source"], "delay", DELAY_PERCENTILES, width=SECOND_MS
        )
        .withColumnRenamed("row_count", "reading_count")
        .join(_count_out_of_order_by_source(deduped), "sensor_source", "left")
        .fillna({"out_of_order_count": 0})
    )


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that reach the curated zone but are too late for the five-minute averages."""
    return find_late_readings(valid_readings(read_messages(spark, data_dir)))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many historical readings each candidate watermark delay would have dropped."""
    return sweep_watermark_delays(read_history(spark, data_dir))


def source_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile historical ingestion delays per source to detect clock skew and slow links."""
    return compute_delay_profile(read_history(spark, data_dir))
