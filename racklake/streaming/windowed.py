"""Watermarked jobs that write each window or session once, after it closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, MINUTE_MS
from racklake.functions.rules import SUPPORTED_SENSORS
from racklake.functions.stats import anomaly_count, observation_count, percent
from racklake.functions.text import site_of
from racklake.operators.curation import is_future_dated, valid_readings
from racklake.operators.windows import (
    closed_window_averages,
    closed_windows,
    with_watermark,
)
from racklake.sources.files import join_path
from racklake.streaming.runner import (
    Sink,
    folder_sink,
    run_on_retained_log,
    small_state_settings,
)

RATE_WINDOW_MS = HOUR_MS
RATE_SLIDE_MS = 15 * MINUTE_MS
RATE_MIN_READINGS = 4
RATE_ALERT_PERCENT = 50
SESSION_GAP = "45 minutes"

# Merge sessions within each partition first, so a high-volume rack shuffles only a few rows.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def guarded_average_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Write five-minute averages to ``averages`` and future-dated readings to ``quarantine``.

    A single far-future reading would advance the watermark past every open window and make all
    subsequent readings late, so such readings are filtered out before the watermark is applied.
    """
    readings = valid_readings(messages)
    averages = closed_window_averages(readings.filter(~is_future_dated()))
    return [
        folder_sink(
            "averages", averages, root, small_state_settings(messages.sparkSession)
        ),
        folder_sink("quarantine", readings.filter(is_future_dated()), root),
    ]


def anomaly_rate_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Write one-hour sliding windows with at least 50% anomalies per site and type to ``alerts``."""
    readings = valid_readings(messages).withColumn("site", site_of("sensor_source"))
    aggregations = [observation_count(), anomaly_count()]
    alerts = (
        closed_windows(
            readings,
            ["site", "sensor_type"],
            aggregations,
            RATE_WINDOW_MS,
            RATE_SLIDE_MS,
        )
        .withColumn(
            "anomaly_rate_percent",
            percent(F.col("anomaly_count"), F.col("observation_count")),
        )
        .filter(F.col("observation_count") >= RATE_MIN_READINGS)
        .filter(F.col("anomaly_rate_percent") >= RATE_ALERT_PERCENT)
    )
    return [folder_sink("alerts", alerts, root)]


def anomaly_session_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Sessionize each rack's anomalies with a 45-minute gap and write the results to ``sessions``."""
    anomalies = valid_readings(messages).filter("is_anomaly")
    counts_by_type = [
        F.count_if(F.col("sensor_type") == sensor_type).alias(f"{sensor_type}_count")
        for sensor_type in SUPPORTED_SENSORS
    ]
    sessions = (
        with_watermark(anomalies)
        .groupBy("sensor_source", F.session_window("stream_time", SESSION_GAP))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("anomaly_count"),
            *counts_by_type,
        )
        .drop("session_window")
    )
    return [folder_sink("sessions", sessions, root, _LOCAL_SESSION_MERGE_CONF)]


def stream_future_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return averages for closed five-minute windows, excluding future-dated readings."""
    root = run_on_retained_log(spark, data_dir, guarded_average_sinks)
    return spark.read.parquet(join_path(root, "averages"))


def stream_sliding_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows with at least 50% anomalies per site and sensor type."""
    root = run_on_retained_log(spark, data_dir, anomaly_rate_sinks)
    return spark.read.parquet(join_path(root, "alerts"))


def stream_anomaly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed anomaly sessions for each rack."""
    root = run_on_retained_log(spark, data_dir, anomaly_session_sinks)
    return spark.read.parquet(join_path(root, "sessions"))
