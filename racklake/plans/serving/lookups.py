"""Serving queries for daily statistics, recent anomalies and the latest reading."""

import warnings
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import (
    DAY_MS,
    calendar_parts,
    format_iso_timestamp,
    add_millis,
    utc_date,
)
from racklake.functions.rules import SUPPORTED_SENSORS
from racklake.functions.stats import summary_aggregates
from racklake.operators.arrivals import latest_ingestion_time
from racklake.operators.curation import decode
from racklake.operators.ordered import top_n_per_group
from racklake.plans.serving.arguments import DAYS, LIMIT, require_supported_sensor
from racklake.plans.topic.inspection import get_tail_messages
from racklake.sources.tables import read_history, read_messages
from racklake.sources.zones import CURATED, ZoneNotAvailable, filter_measured_since

ALL_SENSORS = ""

# Lookback windows to search for enough anomalies before falling back to a full zone scan.
SEARCH_DAYS = (1, 8, 64)


def newest_first() -> list[Column]:
    """Return the sort order for anomalies. Message position breaks ties within a second."""
    return [
        F.desc("event_time"),
        F.desc("message_offset"),
        F.asc("partition_id"),
        F.asc("topic"),
    ]


def explode_anomalies_by_filter(readings: DataFrame) -> DataFrame:
    """Return a row per anomaly and matching ``sensor_filter``: its type and ``ALL_SENSORS``."""
    filters = F.array_distinct(F.array(F.lit(ALL_SENSORS), "sensor_type"))
    return readings.filter("is_anomaly").withColumn("sensor_filter", F.explode(filters))


def daily_stats(
    readings: DataFrame,
    sensors: Sequence[str],
    days: int = DAYS.default,
    now: Column | None = None,
) -> DataFrame:
    """Aggregate readings by sensor type and UTC day, starting ``days`` * 24 hours before ``now``."""
    for sensor in sensors:
        require_supported_sensor(sensor)
    DAYS.require(days)
    start_time = add_millis(
        F.current_timestamp() if now is None else now, -days * DAY_MS
    )
    return (
        filter_measured_since(readings, start_time)
        .filter(F.col("sensor_type").isin(*sensors))
        .groupBy("sensor_type", utc_date("event_time").alias("day"))
        .agg(*summary_aggregates())
        .withColumn("day", F.col("day").cast("string"))
        .orderBy("sensor_type", "day")
    )


def _require_anomaly_arguments(filters: Sequence[str], limit: int) -> None:
    for sensor in set(filters) - {ALL_SENSORS}:
        require_supported_sensor(sensor)
    LIMIT.require(limit)


def get_latest_anomalies(
    readings: DataFrame,
    filters: Sequence[str] = (ALL_SENSORS,),
    limit: int = LIMIT.default,
) -> DataFrame:
    """Return the latest anomalies per filter (a sensor type or ``ALL_SENSORS``) in one scan."""
    _require_anomaly_arguments(filters, limit)
    if ALL_SENSORS not in filters:
        readings = readings.filter(F.col("sensor_type").isin(*filters))
    candidates = explode_anomalies_by_filter(readings).filter(
        F.col("sensor_filter").isin(*filters)
    )
    date_parts = calendar_parts("event_time")
    return (
        top_n_per_group(candidates, ["sensor_filter"], newest_first(), limit)
        .select(
            "sensor_filter",
            "place",
            "sensor_type",
            "value",
            "unit",
            format_iso_timestamp("event_time").alias("event_time"),
            "sensor_source",
            "producer_anomaly",
            "is_anomaly",
            *(date_parts[part].alias(part) for part in CURATED.calendar),
        )
        .orderBy("sensor_filter", "place")
    )


def get_latest_messages(
    messages: DataFrame, sensors: Sequence[str] = tuple(SUPPORTED_SENSORS)
) -> DataFrame:
    """Return the latest message by event timestamp per topic and sensor type from the log's tail.

    Messages are returned as sent: only the sensor field has to be valid.
    """
    for sensor in sensors:
        require_supported_sensor(sensor)
    columns = [
        "timestamp_ms",
        "value",
        "partition_id",
        "message_offset",
        "message_key",
        "raw_json",
    ]
    sort_key = F.struct("timestamp_ms", "message_offset", "partition_id")
    return (
        decode(get_tail_messages(messages))
        .filter(F.col("sensor_type").isin(*sensors))
        .withColumn("timestamp_ms", F.coalesce("event_timestamp_ms", F.lit(0)))
        .groupBy("topic", "sensor_type")
        .agg(F.max_by(F.struct(*columns), sort_key).alias("latest"))
        .select("topic", "sensor_type", "latest.*")
    )


def look_up_daily_stats(
    spark: SparkSession,
    lake_root: str,
    sensor: str,
    days: int = DAYS.default,
    now: Column | None = None,
) -> DataFrame:
    """Query daily statistics from the curated zone.

    Raises ``ZoneNotAvailable`` if the zone is missing. An empty result is not an error.
    """
    return daily_stats(CURATED.read(spark, lake_root), [sensor], days, now)


def _prune_to_recent_days(readings: DataFrame, sensor: str, limit: int) -> DataFrame:
    """Prune old partitions using the shortest lookback that contains ``limit`` anomalies, if any."""
    for days in SEARCH_DAYS:
        recent = filter_measured_since(
            readings, F.lit(datetime.now(UTC) - timedelta(days=days))
        )
        anomalies = recent.filter("is_anomaly")
        if sensor != ALL_SENSORS:
            anomalies = anomalies.filter(F.col("sensor_type") == sensor)
        if len(anomalies.select().take(limit)) == limit:
            return recent
    return readings


def look_up_anomalies(
    spark: SparkSession,
    lake_root: str,
    sensor: str | None = None,
    limit: int = LIMIT.default,
) -> DataFrame:
    """Query recent anomalies from the curated zone. Warn and return no rows if it is missing."""
    sensor = sensor or ALL_SENSORS
    _require_anomaly_arguments([sensor], limit)
    try:
        readings = _prune_to_recent_days(CURATED.read(spark, lake_root), sensor, limit)
    except ZoneNotAvailable as exc:
        warnings.warn(str(exc), stacklevel=2)
        readings = CURATED.empty(spark)
    return get_latest_anomalies(readings, [sensor], limit)


def daily_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per sensor type for the week before the latest ingestion time."""
    history = read_history(spark, data_dir)
    return daily_stats(history, SUPPORTED_SENSORS, now=latest_ingestion_time(history))


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent anomalies in the history, overall and per sensor type."""
    return get_latest_anomalies(
        read_history(spark, data_dir), [ALL_SENSORS, *SUPPORTED_SENSORS]
    )


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per sensor type, read directly from the tail of the topic."""
    return get_latest_messages(read_messages(spark, data_dir))
